"""Fingerprints, byte-level BPE, personal data and URLs against plain versions of the same definitions.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import hashlib
import random
import re
from pathlib import Path

import pytest
import tiktoken

from roadlens.llm import byte_bpe, pii, urls, winnowing

DOCS = "doc_id long, text string, key string, kind string, spans string"


@pytest.fixture(scope="module")
def ranks_file() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS)


def test_bpe_equals_the_library(spark, ranks_file):
    random.seed(1)
    texts = [None, "", " ", "   ", "a  b", "a \n b\n", "\n\n", " leading", "trailing ", "it's we'll 's", "x\u00a0y \u2003 z",
             "\x1c\x1d a\x85b", "ñandú ÉÈ 漢字 🙂🙂", "aaaaaaaaaaaa", "12345 67", "a" * 5000, "ab" * 3000 + "!" * 999,
             "<|endoftext|>", *("".join(random.choices(" \n\tabé1.'s", k=60)) for _ in range(60))]
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                                 mergeable_ranks=byte_bpe.read_ranks(ranks_file))
    docs = documents(spark, texts)
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_file), ranks_file).collect()
    assert len(got) == len(texts)
    assert sorted(byte_bpe.encode_and_decode(docs, ranks_file).collect()) == sorted(got)
    for row in got:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == encoding.encode_ordinary(text), repr(text)
        assert bytes(row["decoded"]) == text.encode()


def slow_winnow(text: str, gram: int, window: int) -> list[int]:
    hashes = [winnowing.winnow(text[i:i + gram], gram, window)[0][0] for i in range(max(1, len(text) - gram + 1))]
    chosen = []
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i:i + window]
        at = i + max(j for j, h in enumerate(part) if h == min(part))
        if at not in chosen:
            chosen.append(at)
    return chosen


@pytest.mark.parametrize("text", ["a", "ab" * 30, "the quick brown fox é 🙂 " * 4, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "xyz"])
def test_winnowing_chooses_the_rightmost_smallest_hash(text):
    assert winnowing.winnow(text, 5, 8)[1].tolist() == slow_winnow(text, 5, 8)


def test_shared_passages_share_a_hash():
    random.seed(2)
    noise = lambda: "".join(random.choices("abcdefghij ", k=80))
    for _ in range(50):
        passage = "".join(random.choices("abcdefghij ", k=winnowing.GRAM + winnowing.WINDOW - 1))
        one, other = (winnowing.winnow(noise() + passage + noise())[0] for _ in range(2))
        assert set(one.tolist()) & set(other.tolist())


def test_every_document_meets_its_successor(spark):
    random.seed(3)
    texts = [None, "", "abc", *("".join(random.choices("abcd ", k=random.randrange(200))) for _ in range(80))]
    got = {r["doc_id"]: r for r in winnowing.compare_with_edits(documents(spark, texts).repartition(5)).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_fingerprint"] == winnowing._hex(winnowing.winnow(edited)[0])
        assert got[i]["near_next"] == winnowing.likeness(winnowing.winnow(text)[0], winnowing.winnow(after)[0])
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["near_edited"] == winnowing.likeness(winnowing.winnow(text)[0], winnowing.winnow(edited)[0])
        assert got[i]["positions"] == winnowing.winnow(text)[1].tolist()
        assert 8 * len(got[i]["positions"]) == len(got[i]["fingerprint"])
    assert winnowing.compare_with_edits(documents(spark, texts).limit(0)).count() == 0
    alone = winnowing.compare_with_edits(documents(spark, ["only one document"])).collect()
    assert [r["near_next"] for r in alone] == [1.0]


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def slow_spans(text: str) -> list[tuple[int, int, int]]:
    def passes(kind: int, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in found.split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 10 <= len(digits) <= 15)
    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS)
                  for m in re.finditer(pattern, text) if passes(kind, m[0]))


def test_known_spans_follow_their_definition():
    random.seed(4)
    texts = ["a@b.c@d.e", "x@y x@y.z. a..b@c-d.e.f", "1.2.3.4.5.6.7.8", "256.1.1.1 001.002.003.255", "4111 1111 1111 1111",
             "4111-1111-1111-1111-1", "+1 (234) 555-0100, +1+12345678901", "+1 " + " " * 40]
    texts += ["".join(random.choices("0123456789.@ -+()ab", k=80)) for _ in range(3000)]
    for text in texts:
        assert pii.known_spans(text) == slow_spans(text), text


def test_masks_leave_nothing_of_overlapping_spans():
    assert pii.mask("call +1 555 0100 200 now", [(5, 3, 16), (8, 2, 20)]) == "call [phone] now"
    assert pii.mask("é a@b.c", [(2, 0, 7)]) == "é [email]" and pii.mask("", []) == ""


def test_contexts_reveal_unknown_identifiers(spark):
    texts = [f"Please write to me at user{i}@mail.example or leave it" for i in range(30)]
    texts += ["Please write to me at user77-at-mail now", "see table no 123456789 for more", None, ""]
    rows = {r["doc_id"]: r for r in pii.personal_data(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and all(len(rows[i]["known"]) == 1 for i in range(30))
    found = rows[30]["spans"]
    assert [texts[30][s["start"]:s["end"]] for s in found] == ["user77-at-mail"] and not rows[30]["known"]
    assert not rows[31]["spans"] and not rows[32]["spans"]
    clean = {r["doc_id"]: r["text"] for r in pii.masked(documents(spark, texts).selectExpr("*", "0L AS n_chars")).collect()}
    assert clean[3] == "Please write to me at [email] or leave it" and clean[30] == "Please write to me at [email] now"
    assert clean[31] == texts[31] and clean[32] is None and clean[33] == ""


def test_found_identifiers_reveal_further_ones(spark):
    long_word = "x" * 500
    texts = [f"Please write to me at user{i}@mail.example or leave it" for i in range(40)]
    texts += [f"Their phone number: +1 555 0100 {i} is private" for i in range(100, 140)]
    names = [f"{name}-at-mail" for name in ("anna", "ben", "cleo", "dan", "eve", "fay", "gus", "hal")]
    texts += [f"Please write to me at {name} now" for name in names] + [f"The private handle is {name}." for name in names]
    hidden = {"The private handle is ivy_b, they say": "ivy_b", "Their phone number: 555 123 4567.": "555 123 4567",
              f"{long_word} me at z-9": "z-9", "Write to me at 7x": "7x"}
    clean = ["Please write to me at once", "a well-known fact, 12 of 13 times", f"me {long_word} at 5", "it's 10-12 miles", "at 5"]
    rows = {r["doc_id"]: r for r in pii.personal_data(documents(spark, [*texts, *hidden, *clean])).collect()}
    for i, text in enumerate([*texts, *hidden, *clean]):
        found = [text[s["start"]:s["end"]] for s in rows[i]["spans"]]
        if i >= 80:
            assert found == ([hidden[text]] if text in hidden else [] if text in clean else [names[(i - 80) % 8]]), text
        assert len(rows[i]["known"]) == (i < 80)


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    pages = [(1, "http://A.Example.NET/en/x?q=/#y", "net/"), (2, "https://b.net/", "c"), (3, "x://notexample.net/en/", ""),
             (4, "http://b.net?x", ""), (5, None, ""), (6, "no scheme", ""), (7, "http://a.org/fr/1#2", ""), (7, "http://a.org/fr/1#2", "")]
    pages += [(100 + i, f"http://{'spam' if i % 2 else 'fine'}.shop.net/{'de' if i % 2 else 'en'}/{i}", "") for i in range(40)]
    rules |= {"fine.shop.net/en/": "allow"}
    pages += [(90, "http://spam.shop.com/en/5", ""), (91, "http://fine.shop.com/en/5", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, rule string")
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(df, rules).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("b.net", "/", "net/", "block") and got[3][2:] == ("net/", "block")
    assert got[4] == ("b.net", "", None, "allow") and got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("a.org", "/fr/1", "org/fr/", "allow")
    assert got[90][3] == got[91][3] == "allow"
    assert urls.judge_urls(df, rules).count() == len(pages)
    assert urls.judge_urls(df.limit(0), rules).count() == 0


def test_words_of_several_blocked_hosts_block_others(spark):
    names = [f"http://pills.{shop}/{i}" for shop in ("one.net", "two.info") for i in range(20)]
    names += [f"http://lone.three.net/{i}" for i in range(20)]
    names += [f"http://{host}.net/es/{i}" for host in ("five", "six") for i in range(20)]
    names += ["http://pills.four.com/1", "http://lone.four.com/1", "http://three.com/1", "http://books.com/1", "http://books.com/es/1"]
    df = spark.createDataFrame(list(enumerate(names)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(df, {"net/": "block", "info/": "block"}).collect()}
    # Only "pills" is blocked by both rules; the folder "es" stands on hosts of one of them alone.
    assert [got[i] for i in range(100, 105)] == ["block", "allow", "allow", "allow", "allow"]


def test_learned_url_rules_hold_without_any_single_fixed_rule(spark):
    random.seed(5)
    words, given = ["a", "b", "c", "d"], {"r1": "block", "r2": "block", "r3": "allow"}
    rows = []
    for _ in range(300):
        rule = random.choice(list(given))
        odds = {"r1": (.9, .5, .1, .5), "r2": (.8, .1, .1, .5), "r3": (.02, .1, .9, .5)}[rule]
        rows.append((f"h{random.randrange(4)}", [w for w, p in zip(words, odds) if random.random() < p], rule, given[rule]))
    labelled = spark.createDataFrame(rows, "host string, tokens array<string>, rule string, label string")
    mined = urls.mine_rules(labelled, 0.02, 0.8)

    def holds(antecedent: list[str], label: str) -> bool:
        met = [r for r in rows if set(antecedent) <= set(r[1])]
        right = [r for r in met if r[3] == label]
        left_out = [([r for r in met if r[2] != rule], [r for r in right if r[2] != rule]) for rule in {r[2] for r in met}]
        return len({r[0] for r in right}) > 1 and all(good and len(good) >= 0.8 * len(rest) for rest, good in left_out)

    kept = {r["rule_id"] for r in urls.holding(mined, labelled, 0.8).collect()}
    expected = {r["rule_id"] for r in mined.collect() if holds(r["antecedent"], r["label"])}
    assert kept == expected and 0 < len(kept) < mined.count()


def test_association_rules_match_all_their_tokens(spark):
    rows = [(["cheap", "pills"], "block"), (["cheap", "flights"], "allow"), (["red", "pills"], "allow")] * 20
    rules = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, label string"), 0.05, 0.9)
    asked = spark.createDataFrame([("a", ["cheap", "pills", "now"]), ("b", ["pills"]), ("c", ["red", "x"]), ("d", [])],
                                  "url string, tokens array<string>")
    assert {r["url"]: r["label"] for r in urls.match_rules(asked, rules).collect()} == {"a": "block", "c": "allow"}

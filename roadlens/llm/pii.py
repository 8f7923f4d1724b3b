"""Personal data: fixed patterns for known forms, and unknown forms by their context.

E-mail addresses, IPv4 addresses, card numbers and phone numbers are found by patterns and
checks.  They are also seeds.  The two words before a seed are a lexical pattern for its
kind, and other identifiers after the same words are instances of it.  An identifier is any run
of digit groups, and any token that is not made of letters alone.  Patterns and instances form
a graph over the whole corpus, which Spark scores in rounds: a pattern is as good as the
instances it finds, an instance as good as its patterns.  Instances of reliable patterns are
reported as further spans of that kind, and count as seeds when the next patterns are sought.

Null texts count as empty, and texts of any length are taken whole.  Repeated rows each get their own
result.  An empty table gives an empty result.  Further columns do no harm, whatever their names.
Positions are code points, ends exclusive.  An address or number that fails its check is dropped, and the search goes on
behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import saved, texts, to_batch

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# No match of these starts inside a run of digits, so runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# From a token's start: groups of digits with a blank or hyphen between them; any token with a digit; and
# letters that go on after a mark other than an apostrophe.
TOKEN = re.compile(r"(?<!\S)(?:[0-9]++(?:[ -][0-9]++)++(?!\w)|(?=\S*[0-9])\S++|[^\w\s]*+[^\W\d_]++(?:_|[^\w\s'’]++)\w\S*+)")
NOT_DIGIT = re.compile(r"[^0-9]")
Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        start = at
        while domain and start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[Span]:
    """``(start, kind number, end)`` of the fixed forms, in order."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def unknown_tokens(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Identifiers that overlap no known span, without the marks around them."""
    ends = iter(known)
    span = next(ends, None)
    for m in TOKEN.finditer(text):
        while span and span[2] <= m.start():
            span = next(ends, None)
        bare = m[0].strip(".,;:!?()[]{}\"'")
        if bare and not (span and span[0] < m.end()):
            start = m.start() + m[0].index(bare)
            yield start, start + len(bare)


def context(text: str, start: int) -> str | None:
    """The two words before a position, in lower case."""
    reach = 64
    while True:  # the first of the words seen may be cut off, so a third one has to be in sight
        words = text[max(0, start - reach):start].lower().split()
        if len(words) > 2 or reach >= start:
            return " ".join(words[-2:]) if len(words) > 1 else None
        reach *= 4


SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
MENTION = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                     ("value", pa.string()), ("context", pa.string())])


def find_mentions(docs: DataFrame) -> DataFrame:
    """Per document its ``known`` spans, and all ``mentions`` (known ones and other identifiers) with context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(batch[name].to_pylist() for name in ("doc_id", "key", "text"))):
                known = known_spans(text)
                spans = [*known, *((start, None, end) for start, end in unknown_tokens(text, known))]
                rows.append((doc_id, key, [dict(zip(("start", "kind", "end"), s)) for s in known],
                             [{"start": s, "kind": kind, "end": e, "value": text[s:e], "context": context(text, s)}
                              for s, kind, e in spans]))
            yield to_batch(rows, {"doc_id": pa.int64(), "key": pa.int64(), "known": pa.list_(SPAN),
                                  "mentions": pa.list_(MENTION)})

    span = "start: long, kind: int, end: long"
    return (with_key(texts(docs)).select("doc_id", "key", "text")
            .mapInArrow(run, f"doc_id long, key long, known array<struct<{span}>>, "
                             f"mentions array<struct<{span}, value: string, context: string>>"))


def with_key(rows: DataFrame) -> DataFrame:
    """Add ``key``, which tells rows apart that repeat an id with another text."""
    return rows.withColumn("key", F.xxhash64("doc_id", "text"))


def unknown_identifiers(mentions: DataFrame, rounds: int = 3, reliable: float = 0.8, least_seeds: int = 5) -> DataFrame:
    """``value`` and ``kind`` of the identifiers that stand where almost only seeds of one kind stand.

    ``mentions`` has ``value``, ``context`` and ``kind`` (null if unknown).  What is found joins the seeds, and
    the search is repeated until it finds no more.
    """
    edges = saved(mentions.where("context is not null").groupBy("context", "value").agg(F.max("kind").alias("seed")))
    found, count = edges.where("seed is null").select("value", F.col("seed").alias("kind")).limit(0), 0
    while True:
        seeded = saved(edges.join(found, "value", "left").select("context", "value", F.coalesce("seed", "kind").alias("seed")))
        more = saved(found.unionByName(reliable_instances(seeded, rounds, reliable, least_seeds)))
        if (total := more.count()) == count:
            return more
        found, count = more, total


def reliable_instances(edges: DataFrame, rounds: int, reliable: float, least_seeds: int) -> DataFrame:
    """``value`` and ``kind`` of the values without a ``seed`` kind that reliable patterns find.

    A pattern's score is the mean score of its distinct instances; an instance's is the mean of its patterns,
    seeds keep 1.
    """
    seeds = edges.where("seed is not null").groupBy("context", F.col("seed").alias("kind")).agg(F.count(F.lit(1)).alias("seeds"))
    usable = seeds.where(F.col("seeds") >= least_seeds).select("context", "kind")
    graph = saved(edges.join(usable, "context")
                  .withColumn("score", F.when(F.col("seed").isNull(), 0.5).otherwise((F.col("seed") == F.col("kind")).cast("double"))))
    for _ in range(rounds):
        patterns = graph.groupBy("context", "kind").agg(F.avg("score").alias("pattern"))
        linked = graph.drop("score").join(patterns, ["context", "kind"])
        instances = (linked.where("seed is null").groupBy("value", "kind").agg(F.avg("pattern").alias("score")))
        graph = saved(linked.drop("pattern").join(instances, ["value", "kind"], "left").withColumn(
            "score", F.when(F.col("seed").isNull(), F.col("score")).otherwise((F.col("seed") == F.col("kind")).cast("double"))))
    best = graph.where("seed is null").groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.where(F.col("best.score") >= reliable).select("value", "best.kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key``, the ``known`` spans and all ``spans`` (``start``, ``kind``, ``end``) of every document."""
    found = saved(find_mentions(docs))
    mentions = found.select("key", F.explode("mentions").alias("m")).select("key", "m.*")
    new = (mentions.where("kind is null").drop("kind").join(unknown_identifiers(mentions), "value")
           .groupBy("key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("new")))
    return (found.join(new, "key", "left")
            .select("doc_id", "key", "known",
                    F.sort_array(F.concat("known", F.coalesce("new", F.array().cast("array<struct<start:long,kind:int,end:long>>"))))
                    .alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans leave nothing of either."""
    pieces, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            pieces += text[at:start], f"[{KINDS[kind]}]"
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, and ``n_chars`` to match."""
    found = (personal_data(docs).where(F.size("spans") > 0)
             .select("key", *(F.col("spans")[part].alias(f"{part}s") for part in ("start", "kind", "end")))
             .dropDuplicates(["key"]))

    @F.pandas_udf("string")
    def clean(text: pd.Series, starts: pd.Series, kinds: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else mask(t, list(zip(s, k, e)))
                          for t, s, k, e in zip(text, starts, kinds, ends)], dtype=object)

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).alias("key"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return (rows.join(found, "key", "left").select("row", clean("row.text", "starts", "kinds", "ends").alias("text"))
            .select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns)))

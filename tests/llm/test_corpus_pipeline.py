"""The corpus pipeline: what each stage keeps and changes, and how a failed run goes on; all texts are made up."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadlens.llm.common import tokenizer_file
from roadlens.session import new_run_id

SYLLABLES = "ba de fi go lu ma ne ri so tu va we".split()
FINNISH = "talo ja vesi joka kanssa tuoda pieni aamu kautta ikkuna koulu hyvin kaikki".split()
CLEAN, BAD = range(300), range(300, 400)
COPY, NEAR_COPY, FOREIGN, WITH_MAIL, EMPTY = 400, 401, 402, 403, 404


def prose(n: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict[int, str | None]]:
    random.seed(11)
    texts: dict[int, str | None] = {i: prose(random.randint(100, 300)) for i in CLEAN}
    texts |= {i: " ".join([prose(2)] * random.randint(40, 90)) for i in BAD}
    texts |= {COPY: texts[7], NEAR_COPY: texts[8] + " once", EMPTY: None, WITH_MAIL: prose(80) + " jo@mail.example " + prose(80),
              FOREIGN: " ".join(random.choices(FINNISH, k=200))}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "xx" if i < COPY else None, "kept") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in CLEAN)) for i in [*CLEAN, *BAD]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_takes_out_what_it_should(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [{r["doc_id"]: r["text"] for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        docs = result
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    gone = [before.keys() - after.keys() for before, after in zip(kept, kept[1:])]
    assert set(BAD) <= gone[0] <= {*BAD, EMPTY, FOREIGN}
    assert FOREIGN in gone[0] | gone[1] and EMPTY in gone[0] | gone[1] and gone[1] <= {FOREIGN, EMPTY}
    assert gone[2] == {COPY, NEAR_COPY} and not gone[3]
    assert kept[4] == kept[3] | {WITH_MAIL: texts[WITH_MAIL].replace("jo@mail.example", "[email]")}


def test_a_failed_run_goes_on_and_writes_the_sequences(spark, corpus, monkeypatch):
    folder, texts = corpus
    name, stages, calls = new_run_id(), corpus_pipeline.STAGES, []

    def counted(number, stage):
        def call(*args):
            calls.append(number)
            if calls.count(number) == 1 and number == 3:
                raise RuntimeError("made-up failure")
            return stage(*args)
        return call

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(label, counted(i, stage)) for i, (label, stage) in enumerate(stages)])
    with pytest.raises(RuntimeError, match="made-up"):
        corpus_pipeline.run(spark, folder, name)
    placed = corpus_pipeline.run(spark, folder, name).collect()
    assert calls == [0, 1, 2, 3, 3, 4]
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in corpus_pipeline.packed_sequences(spark, name).collect()}
    tokenizer = Tokenizer.from_str(Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8"))
    assert {r["doc_id"] for r in placed} == {*CLEAN, WITH_MAIL}
    for r in placed:
        if r["doc_id"] in CLEAN:
            ids = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 1]
            assert sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]].tolist() == ids[r["start"]:r["start"] + r["length"]]
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in placed)
    again = corpus_pipeline.run(spark, folder, name)
    assert again.count() == len(placed) and len(calls) == 6

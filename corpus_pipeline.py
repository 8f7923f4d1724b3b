"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written as
Parquet before the next begins:

1. documents of low quality go,
2. documents whose language cannot be told go,
3. of each group of near duplicates one document stays,
4. personal data is masked in the texts,
5. the texts are tokenized, and each piece gets its place in a training sequence.

Last, the sequences themselves are written.  A run that has a name can go on after its last complete
stage.  Once a stage is complete, the copy of the documents that it read is emptied.

Null texts count as empty; they have no language, so they go in the second stage.  Of repeated rows one
stays.  An empty table gives no sequences.  Other columns are kept up to the last stage, whatever their names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm import language, packing, pii, quality, simhash
from roadlens.llm.common import is_held_out, read_table, tokenizer_file
from roadlens.llm.queries import learnable_labels
from roadlens.session import new_run_id, workdir
from roadlens.sources.versioned import current_version, publish, read_current, table_path

DOCUMENTS, SEQUENCES = "documents", "sequences"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.good_documents(docs, learnable_labels(spark, sf_dir, "quality"), least_score=0.3)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.in_known_languages(docs, language.learn_languages(docs.where(~is_held_out())))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_of_each_group(docs, shingle_words=3, radius=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.masked(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return packing.place_pieces(packing.token_pieces(docs, tokenizer, capacity=4096, end_id=1, keep_ids=True), capacity=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, run_name: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a data folder; the result says where each piece of text went.

    ``packed_sequences`` reads the sequences of a run by its ``run_name``.  Calling a failed run again by its
    name continues it.
    """
    target = _target(spark, run_name or new_run_id())
    complete = int(current_version(spark, target) or 0)
    docs, own_copy = read_table(spark, sf_dir, DOCUMENTS), None
    if complete:
        docs = _stage_result(spark, target, min(complete, len(STAGES)))
    for number, (_, stage) in enumerate(STAGES[complete:], complete + 1):
        publish(spark, [(DOCUMENTS, stage(spark, docs, sf_dir))], target, str(number))
        if own_copy:
            spark.createDataFrame([], docs.schema).write.mode("overwrite").parquet(own_copy)
        docs, own_copy = _stage_result(spark, target, number), table_path(target, DOCUMENTS, str(number))
    if complete <= len(STAGES):
        publish(spark, [(SEQUENCES, packing.packed_sequences(docs))], target, str(len(STAGES) + 1))
    return docs.drop("ids")


def packed_sequences(spark: SparkSession, run_name: str) -> DataFrame:
    """``sequence_id`` and ``ids`` (little-endian, 32 bits each) of a complete run."""
    return read_current(spark, _target(spark, run_name), SEQUENCES)


def _target(spark: SparkSession, run_name: str) -> str:
    return workdir(spark, "corpus", run_name)


def _stage_result(spark: SparkSession, target: str, number: int) -> DataFrame:
    return spark.read.parquet(table_path(target, DOCUMENTS, str(number)))

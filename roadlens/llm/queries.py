"""Each corpus operator with production settings over the tables of a data folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    byte_bpe,
    infilling,
    language,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    urls,
    windows,
    winnowing,
)
from roadlens.llm.common import is_held_out, read_table, tokenizer_file


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 4096 tokens."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer, capacity=4096, end_id=1)
    return packing.place_pieces(pieces, capacity=4096).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the group of near duplicates they belong to: three-word shingles, three bits apart."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=3)


def learnable_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The label ``name`` of the documents that are not held out for testing."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where(~is_held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(name).alias("label"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good; a document is kept from a score of 0.3 on."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"),
                                   learnable_labels(spark, data_dir, "quality"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of documents, of edited copies, and how alike they are."""
    return winnowing.compare_with_edits(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify_language(docs, language.learn_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; it is reported from a score of 0.5 on."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.learn_weights(docs, learnable_labels(spark, data_dir, "toxic")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, judged by their URLs."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    ranks = Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()
    decoded = byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and how much of each kind has a fixed form."""
    found = pii.personal_data(read_table(spark, data_dir, "documents"))
    count = lambda i: F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)),
                        F.sha2(pii.span_text(F.col("known")), 256).alias("base_sha256"),
                        pii.span_text(F.col("spans")).alias("spans"))


def filled_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document goes when all fill windows of 4096 tokens without padding."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    pieces = windows.window_pieces(read_table(spark, data_dir, "documents"), tokenizer, capacity=4096, end_id=2)
    return windows.fill_windows(pieces, capacity=4096).drop("ids")


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the documents with their middles moved to the end, and of the texts rebuilt from them."""
    moved = infilling.fill_in_middle(read_table(spark, data_dir, "documents"), seed=7)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.restored_text(), 256).alias("restored_sha256"))

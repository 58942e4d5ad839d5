"""Turns raw documents into token ids for training, in stages that each read the last one's files.

Poor documents go first, as they would cost time in every later stage. Then lines that many documents
share go, so that what is left of two pages can be compared, and one document of each group of
near-duplicates stays. What is left is mixed, so that rare languages gain, and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm import byte_pairs, line_dedup, quality_model, simhash_index, source_mixing
from niaga.llm.common import DOCUMENT_COLUMNS, join_rows, keyed_texts, read_table
from niaga.session import fresh_folder


def as_documents(keyed: DataFrame, text: str = "text") -> DataFrame:
    """The columns of documents again, with the length of the text as it is now."""
    rest = [F.col(f"row.{c}") for c in ("lang", "source")]
    return keyed.select("doc_id", F.col(text).alias("text"), *rest, F.char_length(text).cast("long").alias("n_chars"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the quality rules reject."""
    judged = quality_model.judge_quality(docs, read_table(spark, sf_dir, "labels"))
    return as_documents(join_rows(keyed_texts(docs), judged.where("not kept").select("doc_id", "text_key").distinct(), "left_anti"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents have out of all but one; every document stays."""
    return as_documents(line_dedup.dedupe_lines(docs), "kept_text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    groups = simhash_index.near_duplicates(docs, shingle=3, max_bits=3)
    first = groups.groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    kept = join_rows(keyed_texts(docs), first, "left_semi")
    if not groups.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text_key"])
    return as_documents(kept)


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of rare languages until each language has its share; every document stays."""
    return source_mixing.mixed_documents(docs.select(*DOCUMENT_COLUMNS))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, is_exact): token ids, and whether they decode to the text."""
    ranks = byte_pairs.read_ranks()
    encoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs.select("doc_id", "text", "lang", "source"), ranks), ranks)
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("is_exact"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("simhash near-dedup", one_of_each_group),
    ("source mixing", mixed_languages),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each stage's result is a new Parquet folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turns a table of documents into token ids for training.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of ``docs``.

A document is told apart by its id and text, so documents that share an id are
treated one by one; rows that share both count as one document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import item_leaks, language_ppm, piece_encoding, repeated_lines, simhash
from aerowx.llm.common import stored
from aerowx.sources.tables import read_table


def _named(docs: DataFrame) -> DataFrame:
    """Each document as one ``row``, beside its ``text`` and an ``identity`` made of its id and text."""
    return docs.select(F.struct("*").alias("row"), "text", F.struct("doc_id", F.xxhash64("text").alias("body")).alias("identity"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: those whose text is NULL or has no letter."""
    model = language_ppm.fit_languages(docs)
    if model is None:  # no document names its language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _named(docs)
    found = language_ppm.identify(rows, model, key="identity")
    rejected = found.where(F.col("lang_pred") == language_ppm.UNDETERMINED).select("identity").distinct()
    return rows.join(stored(rejected, "rejected"), "identity", "left_anti").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes blocks of lines that an earlier document has; a document that loses all its text goes."""
    cut = repeated_lines.drop_repeated_lines(docs)
    left = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of every group of near-duplicates."""
    rows = _named(docs)
    groups = simhash.near_duplicates(rows, key="identity")
    first = groups.where(F.col("identity") == F.col("component_id")).select("identity").distinct()
    kept = rows.join(first, "identity", "left_semi").dropDuplicates(["identity"])
    return kept.select("row.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    rows = _named(docs)
    items = item_leaks.split_items(read_table(spark, folder, "benchmark"))
    leaks = item_leaks.leaked_items(rows, items, key="identity").select("identity").distinct()
    return rows.join(stored(leaks, "leaks"), "identity", "left_anti").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    about = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("about"), "text")
    coded = piece_encoding.encode_texts(about, model_file, key="about")
    return coded.select("about.*", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

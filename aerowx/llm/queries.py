"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

A job applies one operator to a whole table and reduces its output to the
columns that describe the result, such as checksums of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowx.llm import (cap_filters, item_leaks, language_ppm, phrases, piece_encoding, quality_rules, repeated_bytes, repeated_lines,
                        shards, simhash, whitening)
from aerowx.llm.common import held_out, stored
from aerowx.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    seen = stored(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              F.struct(*[c.alias(n) for n, c in quality_rules.text_statistics(F.col("text")).items()])
                              .alias("s")).select("doc_id", "held_out", "s.*"), "statistics")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = quality_rules.fit_rules(seen.where(~F.col("held_out")).join(labels, "doc_id"), "quality")
    return seen.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece count of every document, with checksums of its ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = piece_encoding.encode_texts(read_table(spark, folder, "documents"), model_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = language_ppm.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language_ppm.identify(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Every document's place in one of 40 contiguous shards of nearly equal bytes."""
    placed = shards.contiguous_shards(read_table(spark, folder, "documents"), n_shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal vectors with the same label."""
    return cap_filters.linked_vectors(read_table(spark, folder, "embeddings"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, one row for each document and item."""
    items = item_leaks.split_items(read_table(spark, folder, "benchmark"))
    return item_leaks.leaked_items(read_table(spark, folder, "documents"), items)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one has, and where those stood."""
    return repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that also start elsewhere."""
    cut = repeated_bytes.repeated_strings(read_table(spark, folder, "documents"), 400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen most varied whitened components of every embedding."""
    white = whitening.whitened_vectors(read_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words stand together most often for their frequency."""
    return phrases.collocations(read_table(spark, folder, "documents"))

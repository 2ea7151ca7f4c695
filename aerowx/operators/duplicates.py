"""Repeated rows found by fingerprint, so that only rows that repeat travel whole.

Grouping a wide table on all of its columns shuffles every row in full.  Here a
row first sends two 64-bit hashes; rows whose pair of hashes occurs once are
unique for certain, and only the others are compared column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowx.session import reliable_checkpoint

HASHES = ["__hash1", "__hash2"]
#: Repeated fingerprints that are sent to every executor at most (16 bytes each before overhead).
MAX_BROADCAST = 2_000_000


def _hashed(rows: DataFrame) -> DataFrame:
    """Adds both hashes.  They skip NULLs by themselves, so whether a column is NULL goes in as well."""
    parts = [x for c in rows.columns for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return rows.select("*", *[F.xxhash64(F.lit(seed), *parts).alias(h) for seed, h in enumerate(HASHES)])


def _fingerprints(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy(*HASHES).agg(F.count(F.lit(1)).alias("__n"))


def duplicate_counts(rows: DataFrame) -> DataFrame:
    """One row: ``duplicated_groups`` (different rows that occur more than once), ``surplus_rows`` (their further copies), ``total_rows``.

    NULL equals NULL.  An empty table gives zeros.
    """
    hashed = _hashed(rows)
    counted = reliable_checkpoint(_fingerprints(hashed).groupBy(F.when(F.col("__n") > 1, F.struct(*HASHES)).alias("repeated")).agg(F.sum("__n").alias("n")))
    repeated = counted.where("repeated is not null").select("repeated.*")
    if repeated.count() <= MAX_BROADCAST:
        repeated = F.broadcast(repeated)
    groups = hashed.join(repeated, HASHES, "left_semi").groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    found = groups.agg(F.count(F.lit(1)).alias("duplicated_groups"), F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("surplus_rows"))
    return found.join(counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows")))


def distinct_rows(rows: DataFrame, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """``rows`` without exact copies.  Unique rows stay where they are, unless more than ``max_broadcast`` fingerprints repeat."""
    hashed = _hashed(rows)
    repeated = reliable_checkpoint(_fingerprints(hashed).where("__n > 1").select(*HASHES))
    if repeated.count() > max_broadcast:
        return rows.distinct()
    repeated = F.broadcast(repeated)
    return hashed.join(repeated, HASHES, "left_anti").drop(*HASHES).unionByName(
        hashed.join(repeated, HASHES, "left_semi").drop(*HASHES).distinct())

"""Column profiles kept per day, so that new rows cost only their own reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sketches have 2^13 registers: distinct counts are estimated within 5 % (more than four standard errors).
REGISTERS = 13


def day_sketches(rows: DataFrame, day: str) -> DataFrame:
    """Per day and other column: rows, missing cells and a mergeable sketch of the distinct values.

    All columns are profiled in one pass and combined before the shuffle, so a
    day with a third of the rows is no burden.
    """
    columns = [c for c in rows.columns if c != day]
    found = rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.struct(F.count_if(F.col(c).isNull()).alias("missing_count"), F.hll_sketch_agg(F.col(c).cast("string").cast("binary"), REGISTERS)
                   .alias("sketch")).alias(f"of_{i}") for i, c in enumerate(columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"of_{i}.missing_count"), F.col(f"of_{i}.sketch"))
                      for i, c in enumerate(columns)])
    return found.select(day, "row_count", F.inline(cells)).select(day, "column_name", "row_count", "missing_count", "sketch")


class DailyProfiles:
    """Profiles stored under ``path``; each load of rows adds its own share."""

    def __init__(self, spark: SparkSession, path: str, day: str) -> None:
        self.spark, self.path, self.day = spark, path, day

    def add(self, rows: DataFrame) -> None:
        """Adds rows that arrived, late ones of earlier days included; nothing else is read."""
        day_sketches(rows, self.day).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Per day and column: ``row_count``, ``missing_count``, ``distinct_day`` and ``distinct_to_date``.

        The last counts values of all days up to that one.  Rows without a day
        are a group of their own and count in no other.
        """
        merged = self.spark.read.parquet(self.path).groupBy(self.day, "column_name").agg(
            F.sum("row_count").alias("row_count"), F.sum("missing_count").alias("missing_count"),
            F.hll_union_agg("sketch").alias("sketch"))
        until = Window.partitionBy("column_name", F.col(self.day).isNull()).orderBy(self.day).rowsBetween(Window.unboundedPreceding, 0)
        return merged.withColumn("to_date", F.hll_union_agg("sketch").over(until)).select(
            self.day, "column_name", "row_count", "missing_count", F.hll_sketch_estimate("sketch").alias("distinct_day"),
            F.hll_sketch_estimate("to_date").alias("distinct_to_date"))

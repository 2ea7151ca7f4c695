"""A folder-based warehouse: layers of Parquet tables, completion markers and star publishing.

Layout under ``root``::

    <layer>/<table>/            one Parquet dataset per stored table
    _layers/<layer>/            marker written after every table of a layer
    <star>/v=<version>/<table>/ one folder per published version of a star
    <star>/days/<table>/v=<version>/
                                days of a table that later versions may go on using
    <star>/_current/            one-row pointer to the version readers use

Every write replaces the table's previous version.  A star is written in
full under a new version folder and only then made current by replacing the
pointer, so readers resolve either the old or the new star, never a mix.
A layer marker is written only after all of that layer's tables, so a restart
never starts from a partly written layer.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Names the rows without a day in a table kept by day.
NO_DAY = "none"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    # tables ---------------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str,
              partition_by: list[str] | None = None) -> DataFrame:
        """Replaces ``layer.table`` with ``df`` and returns the stored table.

        With ``partition_by`` the table is laid out in one folder per value
        (readers filtering on it skip the other folders).  Rows are first
        rebalanced on those columns: adaptive execution splits a value that
        holds a large share of the rows over several tasks instead of one.
        """
        _writer(df, partition_by).mode("overwrite").format(self.fmt).save(self.path(layer, table))
        return self.read(layer, table)

    def load_table(self, df: DataFrame, layer: str, table: str, mode: str = "replace",
                   primary_key: str | None = None,
                   foreign_keys: dict[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
        """Writes a table after normalising its column names and checking its keys.

        ``mode='replace'`` overwrites; ``'fail'`` refuses to touch an existing
        table.  A primary key must be non-null and unique; each foreign key
        ``{column: (parent, parent_column)}`` must find its non-null values in
        the parent.  Any violation raises before anything is written.
        """
        from aerowx.functions.names import normalize_columns
        from aerowx.operators.quality import foreign_key_violations, primary_key_violations

        if mode not in ("replace", "fail"):
            raise ValueError(f"unknown mode {mode!r}")
        if mode == "fail" and self.exists(layer, table):
            raise FileExistsError(f"{layer}.{table} already exists")
        df = normalize_columns(df)
        problems = []
        if primary_key:
            n = primary_key_violations(df, primary_key).first()["violations"]
            if n:
                problems.append(f"primary key {primary_key}: {n} rows")
        for col, (parent, parent_col) in (foreign_keys or {}).items():
            n = foreign_key_violations(df, col, parent, parent_col).first()["violations"]
            if n:
                problems.append(f"foreign key {col}: {n} rows")
        if problems:
            raise ValueError(f"{layer}.{table} not written: {'; '.join(problems)}")
        return self.write(df, layer, table)

    def reload(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Replaces the rows of an existing table, keeping its stored column names and types."""
        stored = self.read(layer, table).schema
        missing = [f.name for f in stored.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{layer}.{table}: new rows lack columns {missing}")
        staged = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in stored.fields])
        # Stage first: the table being replaced may be what ``df`` reads from.
        tmp = self.write(staged, "_staging", f"{layer}__{table}")
        return self.write(tmp, layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        try:
            self.read(layer, table).schema
            return True
        except AnalysisException:
            return False

    # layer markers ----------------------------------------------------------
    def mark_complete(self, layer: str, run_id: str) -> None:
        marker = self.spark.createDataFrame([(layer, run_id, time.time())],
                                            "layer string, run_id string, completed_at double")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_layers/{layer}")

    def clear_mark(self, layer: str) -> None:
        """Marks ``layer`` as not complete (before it is rewritten)."""
        empty = self.spark.createDataFrame([], "layer string, run_id string, completed_at double")
        empty.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_layers/{layer}")

    def is_complete(self, layer: str) -> bool:
        try:
            return self.spark.read.parquet(f"{self.root}/_layers/{layer}").limit(1).count() == 1
        except AnalysisException:
            return False

    # star publishing ----------------------------------------------------------
    def stage_star(self, star: str, tables: dict[str, DataFrame], version: str | None = None) -> tuple[str, dict[str, DataFrame]]:
        """Writes every table of a star under a new version, or adds them to one; nothing is visible yet."""
        version = version or f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        stored = {}
        for name, df in tables.items():
            p = f"{self.root}/{star}/v={version}/{name}"
            df.write.mode("overwrite").format(self.fmt).save(p)
            stored[name] = self.spark.read.format(self.fmt).load(p)
        return version, stored

    def stage_days(self, star: str, version: str, table: str, rows: DataFrame, day: str) -> tuple[DataFrame, dict[str, str]]:
        """Writes rows of a daily table under a new version; returns them and the days written, each with its version.

        A later version lists the days that it keeps beside those that it wrote,
        so they are not copied.  Many days share a file, so the number of files
        follows the size of the rows, not the number of days.  Rows that come
        with their days together are also found by day without reading the rest.
        """
        path = f"{self.root}/{star}/days/{table}/v={version}"
        rows.write.mode("overwrite").format(self.fmt).save(path)
        stored = self.spark.read.schema(rows.schema).format(self.fmt).load(path)
        days = stored.select(day).distinct().collect()
        return stored, {NO_DAY if d[0] is None else str(d[0]): version for d in days}

    def publish_star(self, star: str, version: str, daily: dict[str, dict] | None = None) -> None:
        """Makes ``version`` the star readers see (one pointer replaced).

        ``daily`` describes the tables kept by day: for each, its ``day``
        column, its ``schema`` and the version that holds each day (``days``).
        """
        listed = json.dumps({t: {**d, "schema": d["schema"].jsonValue()} for t, d in (daily or {}).items()})
        pointer = self.spark.createDataFrame([(version, listed)], "version string, daily string")
        pointer.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{star}/_current")

    def _pointer(self, star: str) -> Row | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{star}/_current").first()
        except AnalysisException:
            return None

    def current_version(self, star: str) -> str | None:
        row = self._pointer(star)
        return None if row is None else row["version"]

    def current_days(self, star: str, table: str) -> dict[str, str]:
        """The days of a table kept by day, each with the version that wrote it."""
        row = self._pointer(star)
        return {} if row is None else json.loads(row["daily"])[table]["days"]

    def star_folder(self, star: str, table: str) -> str | None:
        """The folder that holds all rows of a published table and no others; None if they lie in several.

        Later versions of the star leave it as it is.
        """
        row = self._pointer(star)
        if row is None:
            raise ValueError(f"star {star!r} has not been published under {self.root}")
        daily = json.loads(row["daily"]).get(table)
        if daily is None:
            return f"{self.root}/{star}/v={row['version']}/{table}"
        whole = set(daily["days"].values()) == {row["version"]}
        return f"{self.root}/{star}/days/{table}/v={row['version']}" if whole else None

    def read_star(self, star: str, table: str) -> DataFrame:
        row = self._pointer(star)
        if row is None:
            raise ValueError(f"star {star!r} has not been published under {self.root}")
        daily = json.loads(row["daily"]).get(table)
        if daily is None:
            return self.spark.read.format(self.fmt).load(f"{self.root}/{star}/v={row['version']}/{table}")
        schema, base = StructType.fromJson(daily["schema"]), f"{self.root}/{star}/days/{table}"
        versions = sorted(set(daily["days"].values()))
        if not versions:
            return self.spark.createDataFrame([], schema)
        typed = StructType([*schema.fields, StructField("v", StringType())])
        stored = self.spark.read.schema(typed).option("basePath", base).format(self.fmt).load([f"{base}/v={v}" for v in versions])
        if versions != [row["version"]]:  # an earlier version also holds days that were replaced since
            current = self.spark.createDataFrame([(v, None if d == NO_DAY else d) for d, v in daily["days"].items()], "__version string, __day string")
            same_day = F.col(daily["day"]).eqNullSafe(F.col("__day").cast(schema[daily["day"]].dataType))
            stored = stored.join(F.broadcast(current), (F.col("v") == F.col("__version")) & same_day, "left_semi")
        return stored.select(*schema.fieldNames())


def _writer(df: DataFrame, partition_by: list[str] | None):
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def summary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, column_count`` of stored tables (counts read back)."""
    rows = [(name, df.count(), len(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


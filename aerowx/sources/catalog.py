"""Tables by name: stored tables registered in the session's catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


class NamedTables:
    """Tables that users read as ``namespace.table``, wherever their files are.

    New rows always go to a folder of their own under ``root``; the name is
    pointed there once they are complete.  Readers therefore see the old rows
    or the new ones, and a failed write leaves the old ones in place.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def register(self, namespace: str, table: str, path: str, schema: StructType, buckets: tuple[int, Sequence[str]] | None = None) -> None:
        """Gives the files under ``path`` a name, in place of whatever had it.

        ``buckets`` (number and columns) says how the files are laid out.
        """
        name = f"`{namespace}`.`{table}`"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
        if self.spark.catalog.tableExists(name) and self.spark.table(name).schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
            return
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        layout = ""
        if buckets:
            keys = ", ".join(f"`{k}`" for k in buckets[1])
            layout = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets[0]} BUCKETS"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files of a table with a location stay
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {layout} LOCATION '{path}'")

    def publish(self, namespace: str, table: str, rows: DataFrame, buckets: tuple[int, Sequence[str]] | None = None,
                folder: str | None = None) -> None:
        """Stores rows and names them.

        ``folder`` may tell where exactly these rows lie already, in files that
        nobody changes.  They are then named there and not copied.

        With ``buckets`` they are laid out and sorted by these columns: joins on
        them then read the table as it lies, without a shuffle of it.
        """
        if folder:
            self.register(namespace, table, folder, rows.schema, buckets)
            return
        path = f"{self.root}/{namespace}/{table}/{uuid.uuid4().hex[:12]}"
        if buckets:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
            written = f"`{namespace}`.`{table}_{uuid.uuid4().hex[:12]}`"
            # Only tables can be written in buckets, so the rows are one for a moment.
            rows.repartition(buckets[0], *buckets[1]).write.bucketBy(buckets[0], *buckets[1]).sortBy(*buckets[1]).option(
                "path", path).saveAsTable(written)
            self.spark.sql(f"DROP TABLE {written}")
        else:
            rows.write.parquet(path)
        self.register(namespace, table, path, rows.schema, buckets)

    def refill(self, namespace: str, table: str, rows: DataFrame, declared: StructType) -> None:
        """Replaces the rows of a table that keeps its columns, their order and types.

        The table is declared by the first call; later ones go by the table.
        A missing column, or a value that its type cannot hold, fails the refill
        and leaves the old rows.
        """
        name = f"`{namespace}`.`{table}`"
        schema = self.spark.table(name).schema if self.spark.catalog.tableExists(name) else declared
        missing = [f.name for f in schema if f.name not in rows.columns]
        if missing:
            raise ValueError(f"{namespace}.{table}: new rows lack columns {missing}")
        fitted = rows.select(*[_fitting(f.name, rows.schema[f.name].dataType, f.dataType) for f in schema])
        path = f"{self.root}/{namespace}/{table}/{uuid.uuid4().hex[:12]}"
        fitted.write.parquet(path)
        self.register(namespace, table, path, schema)


def _fitting(name: str, given: DataType, wanted: DataType) -> Column:
    if given == wanted:
        return F.col(name)
    cast = F.col(name).try_cast(wanted)
    message = F.concat(F.lit(f"{name} cannot hold "), F.col(name).cast("string"))
    return F.when(F.col(name).isNotNull() & cast.isNull(), F.raise_error(message).cast(wanted)).otherwise(cast).alias(name)

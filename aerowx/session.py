"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "aerowx", checkpoint: str | None = None) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    ``master`` is left to ``spark-submit`` (or PySpark's local default) when
    not given.  On a cluster, size ``shuffle_partitions`` so a shuffle
    partition stays near 128-256 MB of input (``recommended_partitions``);
    adaptive execution then coalesces small partitions and splits skewed
    join partitions at run time.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return (
        builder
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def recommended_partitions(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 8) -> int:
    """Shuffle partitions so each holds about ``partition_bytes`` of input."""
    return max(minimum, -(-input_bytes // partition_bytes))


#: Whether a join shuffles rows again that lie together by some of its columns only.
JOINS_SHUFFLE_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@contextmanager
def wide_row_steps(spark: SparkSession) -> Iterator[None]:
    """Settings for steps that write wide rows; they hold for what is executed inside.

    No step gets generated code that is too long for the JVM to compile.

    The JVM only interprets methods of more than 8,000 bytes, which takes
    several times as long.  Spark fuses the operators of a step into one method,
    which passes that length at about 40 columns; with this limit it runs such
    operators one by one.

    Rows that lie together by one column of a join are not shuffled again for
    its other columns (see :func:`aerowx.operators.joins.beside_by_day`).
    """
    settings = {"spark.sql.codegen.hugeMethodLimit": "8000", JOINS_SHUFFLE_BY_ALL_KEYS: "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage (surrogate keys, streaming state, staged merges)
    write there, so the folder must be on storage every executor can reach.
    Where the setting is absent, a ``_checkpoints`` folder in the session's
    warehouse location is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    # Unset: fall back to a folder inside the session's warehouse location,
    # which a cluster keeps on shared storage like the tables themselves.
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Uses the session's checkpoint folder, or ``fallback`` where none is set.

    Meant for local runs and tests; a cluster names its shared folder in
    ``spark.checkpoint.dir``.
    """
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows even when an
    executor is lost and tasks are re-run (for example after ids were drawn
    from partition positions).  They are kept as Parquet, which takes a fraction
    of the space of a checkpoint of whole rows and is read by column.
    """
    path = scratch_path(df.sparkSession, "kept-rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"

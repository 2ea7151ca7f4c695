"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` as Parquet into the shared checkpoint folder and reads it back.

    Cuts lineage like a checkpoint, but compressed and by column, so later
    steps read only what they use and a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: What a Python worker keeps from one task to the next, by name.
_kept: dict[str, Any] = {}


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` made in this Python worker; kept until a task runs that has no use for ``name``."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def _forget_all_but(name: str | None) -> None:
    for other in _kept.keys() - {name}:
        del _kept[other]


def returning_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], keeps: str | None = None) -> Callable:
    """Has a function over Arrow batches give free memory back to the system after each batch that it makes.

    ``keeps`` names what it uses of :func:`kept_by_worker`; the rest is dropped.

    Spark keeps Python workers for later tasks.  What Arrow and the C library
    hold on to in them would otherwise add up over the stages of a job.
    """
    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _forget_all_but(keeps)
        for batch in run(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
        if trim:
            trim(0)

    return lean


def held_out(key: Column, folds: int = 5) -> Column:
    """True for the fold that no model learns from: crc32 of the key's text divisible by ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def bounded_sample(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """About ``rows`` of ``total`` rows, chosen by a hash of ``key`` so that reruns agree."""
    if total <= rows:
        return df
    share = int(rows / total * 1_000_000)
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share)

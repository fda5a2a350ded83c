"""Intermediate tables in the shared folder, and small filters built from large tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import job_folder

# Bytes of a bit filter that travel as one row.
SLICE_BYTES = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, so what follows survives lost executors and never repeats the
    work behind ``df``.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside hand tasks at most ``rows`` rows at a time: for tables whose single rows are large."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def portions(batches: Iterable, size: int = 1 << 22) -> Iterator:
    """Cut record batches or arrays into slices of about ``size`` bytes, of one row at least.

    What a task computes from a slice is several times larger than the slice, so this bounds its memory.
    """
    for batch in batches:
        rows = max(len(batch) * size // max(batch.nbytes, 1), 1)
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def returning_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same function of a task's batches, which gives memory back once the last one is done.

    Python processes wait for further tasks, and Arrow would keep the memory of past batches meanwhile.
    """
    def wrapped(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return wrapped


def bit_filter(df: DataFrame, bits: int, tasks: int = 8) -> np.ndarray:
    """A table of 2**bits bits with the bit of every 64-bit hash in the only column of ``df``.

    Its size does not depend on the data, so it can be broadcast.  ``passes`` lets through
    every value that was put in, and a few others: an exact join must follow.  Tasks merge
    their tables slice by slice, so the driver receives a single one, task by task; ``tasks``
    is also the number of these, however many partitions a shuffle has.
    """
    def build(batches):
        table = np.zeros(1 << (bits - 3), np.uint8)
        for batch in batches:
            _set_bits(table, batch.column(0).to_numpy(zero_copy_only=False), bits)
        for at in range(0, len(table), SLICE_BYTES):
            if (part := table[at:at + SLICE_BYTES]).any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part.tobytes()], pa.binary())], ["at", "part"])

    def merge(slices: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part.as_py(), np.uint8) for part in slices["part"]]
        return pa.table({"at": slices["at"][:1], "part": pa.array([np.bitwise_or.reduce(parts).tobytes()], pa.binary())})

    table = np.zeros(1 << (bits - 3), np.uint8)
    merged = df.coalesce(tasks).mapInArrow(returning_memory(build), "at long, part binary").groupBy("at").applyInArrow(merge, "at long, part binary")
    for at, part in merged.coalesce(tasks).toLocalIterator():
        table[at:at + len(part)] = np.frombuffer(part, np.uint8)
    return table


def _set_bits(table: np.ndarray, values: np.ndarray, bits: int) -> None:
    at = values.view(np.uint64) >> np.uint64(64 - bits)
    np.bitwise_or.at(table, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def passes(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may have been put into ``table``."""
    bits = int(len(table)).bit_length() + 2
    at = values.view(np.uint64) >> np.uint64(64 - bits)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def list_array(values: np.ndarray, lengths: np.ndarray | list[int], kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))

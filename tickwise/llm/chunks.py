"""Documents stored in chunks, and compact messages between chunks and buckets.

Some jobs compare short stretches of all texts with each other. As one row
per stretch that would move many times the text itself. Here documents are
stored once as compressed chunks of a few megabytes; a chunk sends all its
stretches of one hash bucket as a single packed row, and gets packed
positions back.
"""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickwise.session import fresh_dir

def frugal(work: Callable) -> Callable:
    """``work``, after which memory that it no longer uses goes back to the system.

    Python workers outlive their tasks; without this each would keep the
    most that any earlier one needed.
    """
    def release() -> None:
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    def to_the_end(rows: Iterator) -> Iterator:
        yield from rows
        release()

    @wraps(work)
    def run(*args):
        found = work(*args)
        if isinstance(found, Iterator):
            return to_the_end(found)
        release()
        return found
    run.__signature__ = inspect.signature(work)  # Spark asks for the number of arguments
    return run


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside drop their shuffled data when they end, not when the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


@contextmanager
def working_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for what only the jobs run inside need; it is deleted when they are done."""
    folder = fresh_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


CHUNK = "chunk bigint, words bigint, rows binary"
ONE = np.uint64(1)


@frugal
def _store(id_col: str, text_col: str, size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks().sort_by(id_col)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as out:
            out.write_table(table)
        spaces = sum(len(t) // 5 for t in table[text_col].to_pylist() if t)
        return pa.RecordBatch.from_arrays([pa.array([made]), pa.array([spaces]), pa.array([sink.getvalue().to_pybytes()])],
                                          ["chunk", "words", "rows"])

    held, total = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False).astype("i8"))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size - total, "right")))
            held.append(batch.slice(at, stop - at))
            total += int(ends[min(stop, len(batch)) - 1] - (ends[at - 1] if at else 0))
            at = stop
            if total >= size or at < len(batch):
                yield packed(held)
                held, total, made = [], 0, made + 1
    if held:
        yield packed(held)


def store_chunks(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 size: int = 6 << 20) -> DataFrame:
    """Write ``docs`` as chunks of about ``size`` bytes of text, sorted by id, and return them.

    ``words`` estimates a chunk's words.
    """
    docs.mapInArrow(partial(_store, id_col, text_col, size), CHUNK).write.parquet(folder)
    return docs.sparkSession.read.schema(CHUNK).parquet(folder)


def load_chunk(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all().combine_chunks()


def buckets_for(chunks: DataFrame, words: int) -> int:
    """Buckets so that each gets the stretches of about ``words`` words, and every core has one."""
    total = chunks.agg({"words": "sum"}).first()[0] or 0
    return max(1 + total // words, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit fingerprint of every word; long texts are split a few megabytes at a time."""
    found, at, step = [], 0, 1 << 22
    while at < len(data):
        end = at + step
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        found.append(np.fromiter(map(xxhash.xxh3_64_intdigest, data[at:end].split()), "u8"))
        at = end
    return np.concatenate(found) if found else np.empty(0, "u8")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Fingerprints of equally long word sequences, from running sums of powers of an odd base."""

    def __init__(self, words: np.ndarray, base: int):
        n = len(words) + 1
        power = np.cumprod(np.r_[ONE, np.full(n - 1, base, "u8")])
        self.undo = np.cumprod(np.r_[ONE, np.full(n - 1, pow(base, -1, 1 << 64), "u8")])
        self.sums = np.r_[np.uint64(0), np.cumsum(mix(words) * power[:-1])]

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.undo[starts])


def pack_positions(positions: np.ndarray) -> bytes:
    """Increasing numbers as their gaps, a byte each; 255 says that the gap goes on."""
    gaps = np.diff(positions, prepend=0)
    more = gaps // 255
    out = np.full(int(more.sum()) + len(gaps), 255, "u1")
    out[np.cumsum(more + 1) - 1] = gaps % 255
    return out.tobytes()


def unpack_positions(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, "u1")
    return np.cumsum(steps, dtype="i8")[steps < 255]

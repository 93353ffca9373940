"""Packs tokenized documents into fixed-length training sequences.

Tasks tokenize their documents and pack them best-fit by themselves. Nearly
full sequences are final. The others are few; they go on as items to a
smaller number of tasks, which pack them best-fit again, and so on up a tree
until one task has seen the last of them. Texts are read once and never
shuffled: a sequence carries only where its pieces come from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.byte_bpe import Encoder, load_vocabulary
from tickwise.session import fresh_dir

PIECE = ("doc_id", "piece", "start", "length", "ids_crc32")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin: largest items first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = rooms >> sizes[item]
        if fitting:
            room = sizes[item] + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        room -= sizes[item]
        if room:
            by_room[room].append(place)
            rooms |= 1 << room
    return bins


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces; only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity
    return [(0, first)] * bool(first) + [(s, capacity) for s in range(first, n_tokens, capacity)]


def _batch(rows: list[tuple[int, tuple]], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.int32())]
    columns += [pa.array([r[1][i] for r in rows], t) for i, t in enumerate(types)]
    return pa.RecordBatch.from_arrays(columns, ["used", *PIECE])


def _merge(items: list[tuple[int, tuple]], capacity: int, types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Bins of ``items``: pairs of a size and the columns of the pieces inside."""
    bins = [(sum(items[i][0] for i in found), tuple(sum((items[i][1][c] for i in found), []) for c in range(5)))
            for found in best_fit([size for size, _ in items], capacity)]
    for at in range(0, len(bins), 5000):
        yield _batch(bins[at:at + 5000], types)


def _tokenize_and_pack(vocabulary, capacity: int, end_id: int, many: int, types: list[pa.DataType],
                       batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, end, items = Encoder.of(vocabulary.value), end_id.to_bytes(4, "little"), []
    for batch in batches:
        for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
            ids = (encoder.ids(text) if text else b"") + end
            for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                items.append((length, ([doc], [piece], [start], [length], [crc])))
        if len(items) >= many:
            yield from _merge(items, capacity, types)
            items = []
    if items:
        yield from _merge(items, capacity, types)


def _repack(capacity: int, types: list[pa.DataType], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    items = []
    for batch in batches:
        used, *pieces = (c.to_pylist() for c in batch.columns)
        items += zip(used, zip(*pieces))
    if items:
        yield from _merge(items, capacity, types)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2,
                   nearly_full: float = 0.996, many: int = 50_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens, followed by ``end_id``, in sequences of at most ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset`` in the sequence. Only documents longer than a sequence are
    cut. A null or empty text is its end token alone. ``many`` bounds the
    items that a task packs at once, so memory does not depend on the input.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    kinds = [docs.schema[id_col].dataType, T.IntegerType(), T.LongType(), T.IntegerType(), T.LongType()]
    schema = T.StructType([T.StructField("used", T.IntegerType()),
                           *(T.StructField(n, T.ArrayType(k)) for n, k in zip(PIECE, kinds))])
    sample = spark.createDataFrame([], schema).toArrow().schema
    types = [sample.field(n).type for n in PIECE]
    folder, bound = fresh_dir(spark, "packing"), int(capacity * nearly_full)

    packed = docs.select(id_col, text_col).mapInArrow(
        partial(_tokenize_and_pack, vocabulary, capacity, end_id, many, types), schema)
    final, step, before = [], 0, None
    while True:
        packed.write.parquet(f"{folder}/{step}")
        packed = spark.read.schema(schema).parquet(f"{folder}/{step}")
        rest = packed.filter(F.col("used") < bound)
        n_rest = rest.count()
        # The last task, or a round that hardly joined any, ends the tree.
        if n_rest < 2 or before is not None and (before[1] == 1 or n_rest > 0.98 * before[0]):
            final.append(packed)
            break
        final.append(packed.filter(F.col("used") >= bound))
        tasks = ceil(n_rest / many)
        before, step = (n_rest, tasks), step + 1
        packed = rest.repartition(tasks).mapInArrow(partial(_repack, capacity, types), schema)
    # Rows are numbered within the files of a round; the round keeps numbers apart.
    whole = None
    for round_, part in enumerate(final):
        part = part.withColumn("sequence_id", F.monotonically_increasing_id() * 64 + round_)
        whole = part if whole is None else whole.unionByName(part)
    # A piece's offset is the length of those before it in its sequence.
    placed = whole.select(
        "sequence_id", F.posexplode(F.arrays_zip(*PIECE)).alias("at", "p"),
        F.col("length").alias("lengths"))
    offset = F.aggregate(F.slice("lengths", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda a, b: a + b)
    return placed.select(F.col("p.doc_id").alias(id_col), "p.piece", "p.start", F.col("p.length").cast("long").alias("length"),
                         "p.ids_crc32", "sequence_id", offset.alias("offset"))

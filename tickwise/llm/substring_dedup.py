"""Removes long passages that occur earlier in a corpus.

Texts are parsed by recompression: rounds name pairs of neighbouring symbols,
starting from words, where a symbol's name alone decides whether it may open
or close a pair. Names are fingerprints of what they stand for, so all tasks
agree on them without a dictionary, and equal passages get equal symbols
except near their ends. Runs of one symbol form no pairs; all places inside a
run look alike and are sent once.

1. Every symbol boundary, named by the words around it, goes to the bucket of
   its name. A repeated passage holds boundaries that occur twice.
2. Around those alone, the word sequences themselves are compared, by 96-bit
   fingerprints. All but the earliest occurrence are removed.

Each task sends equal names once, so a passage in a third of all documents
costs a bucket no more rows than there are tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickwise.llm.chunks import (Stretches, buckets_for, frugal, load_chunk, mix, pack_positions, store_chunks,
                                 unpack_positions, word_hashes)
from tickwise.session import fresh_dir

BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
ROUNDS = 3
SENT = "bucket int, chunk bigint, names binary, positions binary, docs binary, sizes binary"
POSITIONS = "chunk bigint, positions binary"
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def parse(words: np.ndarray, window: int) -> np.ndarray:
    """Starts of the symbols left after the rounds.

    Whether a boundary stays depends on at most ``2**ROUNDS - 1`` words on each
    side, and no symbol is longer than the rest of a window; so each window
    holds a boundary that every equal window has in the same place.
    """
    longest = min(2 ** ROUNDS, window - 2 * (2 ** ROUNDS - 1) + 1)
    names, sizes, starts = words, np.ones(len(words), "i8"), np.arange(len(words))
    for round_ in range(ROUNDS):
        opens = mix(names + np.uint64(round_ + 1)) >> np.uint64(63) == 1
        pair = np.flatnonzero(opens[:-1] & ~opens[1:] & (sizes[:-1] + sizes[1:] <= longest))
        names, sizes = names.copy(), sizes.copy()
        names[pair] = mix(names[pair] * np.uint64(3) + mix(names[pair + 1]))
        sizes[pair] += sizes[pair + 1]
        stay = np.ones(len(names), bool)
        stay[pair + 1] = False
        names, sizes, starts = names[stay], sizes[stay], starts[stay]
    return starts


class _Words:
    """The words of a chunk's documents, one after another."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str):
        self.table, self.ids = table, table[id_col].to_numpy()
        self.texts = [(t or "").encode() for t in table[text_col].to_pylist()]
        hashes = [word_hashes(t) for t in self.texts]
        self.ends = np.cumsum([len(h) for h in hashes])
        self.words = np.concatenate(hashes)

    def room(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the same document before each position, and from it on."""
        doc = np.searchsorted(self.ends, positions, "right")
        return positions - np.r_[0, self.ends][doc], self.ends[doc] - positions


def _by_bucket(names: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket's indexes, in order."""
    bucket = (names % np.uint64(buckets)).astype("i8")
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def _first_and_repeated(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of each name's first place; which places are not first; which names have several."""
    order = np.argsort(names, kind="stable")
    new = np.r_[True, names[order[1:]] != names[order[:-1]]][:len(names)]
    later, several = np.empty(len(names), bool), np.empty(len(names), bool)
    later[order], several[order] = ~new, ~new | np.r_[~new[1:], False][:len(names)]
    return np.flatnonzero(~later), later, several


def _rows(rows: list[tuple], ddl: str) -> pa.Table:
    names = [c.split()[0] for c in ddl.split(", ")]
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.table({n: pa.array([r[i] for r in rows], kinds[c.split()[1]])
                     for i, (n, c) in enumerate(zip(names, ddl.split(", ")))})


@frugal
def _send_boundaries(window: int, buckets: int, id_col: str, text_col: str,
                     batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    side = 2 ** ROUNDS - 1
    for batch in batches:
        for chunk, _, rows in zip(*(c.to_pylist() for c in batch.columns)):
            own = _Words(load_chunk(rows), id_col, text_col)
            starts = parse(own.words, window)
            before, after = own.room(starts)
            starts = starts[(before >= side) & (after >= side)]
            names = Stretches(own.words, BASE).at(starts - side, 2 * side)
            first, _, several = _first_and_repeated(names)
            sent = [(b, chunk, (names[first[i]] >> np.uint64(32)).astype("<u4").tobytes(), pack_positions(starts[first[i]]),
                     None, None) for b, i in _by_bucket(names[first], buckets)]
            sent.append((chunk % buckets, chunk, None, pack_positions(starts[several]), None, None))
            yield from _rows(sent, SENT).to_batches()


@frugal
def _answer(table: pa.Table, chosen: Callable[[pa.Table], list[np.ndarray]]) -> pa.Table:
    """For each row sent, the chosen positions; rows without names are passed on as they are."""
    known, asked = table.filter(table["names"].is_null()), table.filter(table["names"].is_valid())
    answers = list(zip(known["chunk"].to_pylist(), known["positions"].to_pylist()))
    for chunk, packed, keep in zip(asked["chunk"].to_pylist(), asked["positions"].to_pylist(), chosen(asked)):
        if keep.any():
            answers.append((chunk, pack_positions(unpack_positions(packed)[keep])))
    return _rows([a for a in answers if a[1]], POSITIONS)


def _shared(asked: pa.Table) -> list[np.ndarray]:
    """Which names more than one chunk has sent."""
    names = [np.frombuffer(n, "<u4") for n in asked["names"].to_pylist()]
    if not names:
        return []
    _, _, several = _first_and_repeated(np.concatenate(names))
    return np.split(several, np.cumsum([len(n) for n in names])[:-1])


@frugal
def _send_windows(window: int, buckets: int, id_col: str, text_col: str, chunk_rows: pa.Table, shared: pa.Table) -> pa.Table:
    if not len(shared):
        return _rows([], SENT)
    chunk, own = chunk_rows["chunk"][0].as_py(), _Words(load_chunk(chunk_rows["rows"][0].as_py()), id_col, text_col)
    side, size = 2 ** ROUNDS - 1, len(own.words)
    near = np.zeros(size + 1, "i8")
    for packed in shared["positions"].to_pylist():
        boundaries = unpack_positions(packed)
        np.add.at(near, np.maximum(boundaries - (window - side), 0), 1)
        np.add.at(near, boundaries - side + 1, -1)
    starts = np.flatnonzero(np.cumsum(near)[:-1] > 0)
    starts = starts[own.room(starts)[1] >= window]
    names, more = Stretches(own.words, BASE).at(starts, window), Stretches(own.words, SECOND_BASE).at(starts, window)
    first, later, _ = _first_and_repeated(names ^ mix(more))
    sent = []
    for bucket, i in _by_bucket(names[first], buckets):
        i = first[i]
        doc = np.searchsorted(own.ends, starts[i], "right")
        docs, sizes = np.unique(doc, return_counts=True)
        begins = np.r_[0, own.ends][docs]
        both = np.empty(len(i), [("a", "<u8"), ("b", "<u4")])
        both["a"], both["b"] = names[i], more[i] >> np.uint64(32)
        sent.append((bucket, chunk, both.tobytes(), pack_positions(starts[i]),
                     np.c_[own.ids[docs], begins].astype("<i8").tobytes(), sizes.astype("<u4").tobytes()))
    if later.any():
        sent.append((chunk % buckets, chunk, None, pack_positions(starts[later]), None, None))
    return _rows(sent, SENT)


def _not_earliest(asked: pa.Table) -> list[np.ndarray]:
    """Which windows another document, or an earlier place in the same one, has before."""
    names = [np.frombuffer(n, [("a", "<u8"), ("b", "<u4")]) for n in asked["names"].to_pylist()]
    if not names:
        return []
    doc, start = [], []
    for docs, sizes, packed in zip(*(asked[c].to_pylist() for c in ("docs", "sizes", "positions"))):
        both = np.repeat(np.frombuffer(docs, "<i8").reshape(-1, 2), np.frombuffer(sizes, "<u4"), axis=0)
        doc.append(both[:, 0])
        start.append(unpack_positions(packed) - both[:, 1])
    every = np.concatenate(names)
    order = np.lexsort((np.concatenate(start), np.concatenate(doc), every["b"], every["a"]))
    later = np.zeros(len(every), bool)
    later[order[1:]] = every[order[1:]] == every[order[:-1]]
    return np.split(later, np.cumsum([len(n) for n in names])[:-1])


@frugal
def _finish(window: int, id_col: str, text_col: str, finish: Callable, chunk_rows: pa.Table, repeated: pa.Table) -> pa.Table:
    table = load_chunk(chunk_rows["rows"][0].as_py())
    texts = [t if t is None else t.encode() for t in table[text_col].to_pylist()]
    starts = np.sort(np.concatenate([np.empty(0, "i8"), *(unpack_positions(p) for p in repeated["positions"].to_pylist())]))
    removed, at = [], 0
    for text in texts:
        size = len(text.split()) if text else 0
        own = starts[np.searchsorted(starts, at):np.searchsorted(starts, at + size)] - at
        gone = np.zeros(size + 1, "i8")
        np.add.at(gone, own, 1)
        np.add.at(gone, own + window, -1)
        removed.append(np.cumsum(gone)[:-1] > 0)
        at += size
    return finish(table, texts, removed)


def _digest(id_col: str, table: pa.Table, texts: list[bytes | None], removed: list[np.ndarray]) -> pa.Table:
    kept = [hashlib.sha256(b" ".join(compress((t or b"").split(), ~r))).hexdigest() for t, r in zip(texts, removed)]
    return pa.table({id_col: table[id_col], "n_words": pa.array([len(r) for r in removed], pa.int64()),
                     "n_removed": pa.array([int(r.sum()) for r in removed], pa.int64()), "kept_sha256": kept})


def cut_words(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the removed words; what stays keeps its own white space."""
    spans, parts = [m.span() for m in _WORD.finditer(text)], []
    edges = np.flatnonzero(np.diff(np.r_[True, removed, True].astype("i1")))
    for first, end in edges.reshape(-1, 2):
        parts.append(text[spans[first][0]:spans[end - 1][1]])
    return b"\n".join(parts)


def _rewrite(text_col: str, table: pa.Table, texts: list[bytes | None], removed: list[np.ndarray]) -> pa.Table:
    new = [cut_words(t, r).decode() if r.any() else t and t.decode() for t, r in zip(texts, removed)]
    place = table.schema.get_field_index(text_col)
    table = table.set_column(place, table.schema.field(place), pa.array(new, table.schema.field(place).type))
    return table.filter(pa.array([not len(r) or not r.all() for r in removed]))


def _dedup(docs: DataFrame, window: int, id_col: str, text_col: str, finish: Callable, schema: T.StructType | str) -> DataFrame:
    if window < 2 * (2 ** ROUNDS - 1) + 3:
        raise ValueError("a window this short need not hold a whole symbol")
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "substring-dedup")
    chunks = store_chunks(docs, f"{folder}/chunks", id_col, text_col)
    buckets = buckets_for(chunks, words=4_000_000)
    shared = chunks.mapInArrow(partial(_send_boundaries, window, buckets, id_col, text_col), SENT) \
        .groupBy("bucket").applyInArrow(lambda t: _answer(t, _shared), POSITIONS)
    repeated = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        lambda c, s: _send_windows(window, buckets, id_col, text_col, c, s), SENT) \
        .groupBy("bucket").applyInArrow(lambda t: _answer(t, _not_earliest), POSITIONS)
    again = spark.read.schema(chunks.schema).parquet(f"{folder}/chunks")
    return again.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(
        lambda c, r: _finish(window, id_col, text_col, finish, c, r), schema)


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of any ``window``-word sequence that starts earlier.

    Earlier means in a document of smaller id, or before in the same one;
    words are separated by ASCII white space. Other texts stay exactly as they
    are, null and empty ones included. Documents of which nothing is left are dropped.
    """
    return _dedup(docs, window, id_col, text_col, partial(_rewrite, text_col), docs.schema)


def repeat_digests(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, how many :func:`remove_repeats` removes, and the digest of the others.

    A null or empty text has no words.
    """
    schema = T.StructType([docs.schema[id_col], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())])
    return _dedup(docs.select(id_col, text_col), window, id_col, text_col, partial(_digest, id_col), schema)

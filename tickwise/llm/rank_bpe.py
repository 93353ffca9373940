"""Byte-level BPE ids by a file of token ranks, with offsets, and back.

A rank file lists tokens as bytes. The ``tokenizers`` library works on
characters, so each byte is written as one visible character; the merges that
it also needs follow from the ranks. Texts are cut at single spaces, where a
new word always starts, and the library encodes every different piece of a
batch once. Decoding looks up the bytes behind each id, so a character whose
bytes are spread over several tokens comes out whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

# A space between two visible characters: no token spans the place before it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# White space beside other white space or at either end, so that spaces are not all such cuts.
_WIDE = re.compile(r"\s\s|\A\s|\s\Z")


def _characters() -> list[str]:
    """The character that stands for each byte: itself if visible, else one from U+0100 on, in order."""
    visible = {b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that merge into ``token``: what is left when all merges of lower rank are done."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank >= ranks[token]:
            raise ValueError(f"no merge of earlier tokens gives {token!r}")
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def load_ranks(path: str) -> tuple[str, list[bytes]]:
    """The library's description of the tokenizer, and the bytes of every id.

    The file has a line per token: its bytes in base64, a space and its rank,
    which is also its id; ranks count from 0 without gaps. Raises
    ``ValueError`` for files that break this, or lack a byte.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))) or any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError(f"{path} does not rank every byte and token once")
    names = _characters()
    spelled = ["".join(names[b] for b in token) for token in tokens]
    merges = [tuple("".join(names[b] for b in half) for half in _halves(t, ranks)) for t in tokens if len(t) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={s: i for i, s in enumerate(spelled)}, merges=merges))
    # The library's own byte-level rule divides texts as files of this kind do.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str(), tokens


class _Words(dict):
    """Ids, as packed bytes, of words that follow a space; one per Python worker and tokenizer.

    When ``limit`` words are known it starts anew, and takes over the earlier ones that are met again.
    """

    _made: dict[str, "_Words"] = {}

    def __init__(self, description: str, sizes: np.ndarray, limit: int = 250_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer, self.sizes, self.limit, self.earlier = Tokenizer.from_str(description), sizes, limit, {}

    @classmethod
    def of(cls, description: str, sizes: np.ndarray) -> "_Words":
        key = hashlib.sha256(description.encode()).hexdigest()
        if key not in cls._made:
            cls._made[key] = cls(description, sizes)
        return cls._made[key]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "i4")

    def learn(self, words: set[str], at_once: int = 20_000) -> None:
        """Encode the words not met yet, many in one text; the offsets of its tokens tell them apart."""
        if len(self) > self.limit:
            self.earlier = dict(self)
            self.clear()
        new = words - self.keys()
        self.update((word, self.earlier[word]) for word in new & self.earlier.keys())
        new = list(new - self.earlier.keys())
        for at in range(0, len(new), at_once):
            some = [word for word in new[at:at + at_once] if not word[-1:].isspace()]
            ids = self.encode(" " + " ".join(some))
            word_ends = np.cumsum(pc.binary_length(pa.array(some, pa.string())).to_numpy() + 1)
            stops = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), word_ends, "right")).tolist() if some else []
            packed = ids.tobytes()
            self.update(zip(some, (packed[a:b] for a, b in zip([0, *stops], stops))))
        # White space at the end would join that before the next word.
        self.update((word, self.encode(" " + word).tobytes()) for word in new if word[-1:].isspace())


def _cut(text: str) -> list[str]:
    """``text`` in pieces that can be encoded one by one; all but the first lack the space that they start with."""
    return _CUT.split(text) if _WIDE.search(text) else text.split(" ")


def _starts(text: bytes, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The character in which each token starts."""
    first = (np.frombuffer(text, "u1") & 0xC0) != 0x80
    ends = np.cumsum(sizes[ids], dtype="i8")
    return (np.cumsum(first, dtype="i4")[ends - sizes[ids]] - 1) if len(ids) else np.empty(0, "i4")


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, "i4"), *values]), pa.int32()))


def _slices(sizes: pa.Array, most: int) -> Iterator[slice]:
    """Rows in runs whose sizes add up to about ``most``."""
    at, held = 0, 0
    for end, size in enumerate(sizes.to_pylist(), 1):
        held += size
        if held >= most or end == len(sizes):
            yield slice(at, end)
            at, held = end, 0


def _encode_batches(tokenizer, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    description, tokens = tokenizer.value
    sizes = np.array([len(t) for t in tokens])
    words = _Words.of(description, sizes)
    for batch in batches:
        for part in _slices(pc.fill_null(pc.binary_length(batch.column(1)), 0), 1 << 21):
            rows = batch.slice(part.start, part.stop - part.start)
            texts = [t or "" for t in rows.column(1).to_pylist()]
            cuts = [_cut(t) for t in texts]
            first = [words.encode(cut.pop(0)).tobytes() for cut in cuts]
            words.learn(set().union(*cuts))
            ids = [np.frombuffer(start + b"".join(map(words.__getitem__, cut)), "i4") for start, cut in zip(first, cuts)]
            starts = [_starts(t.encode(), i, sizes) for t, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays([rows.column(0), _lists(ids), _lists(starts)], ["id", "ids", "starts"])


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``starts`` (the character, from 0, in which each token starts) of every text.

    Strings that name special tokens elsewhere are plain text here. A null
    text counts as empty and has no ids. Repeated rows are encoded each; an
    empty table gives an empty result. Texts of any length are encoded
    whole; a task holds the ids of about two million bytes of text, or those
    of one longer text.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("starts", T.ArrayType(T.IntegerType()))])
    return docs.select(id_col, text_col).mapInArrow(partial(_encode_batches, tokenizer), schema)


def _decode_batches(tokenizer, at: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = pa.array(tokenizer.value[1], pa.binary())
    for batch in batches:
        sizes = pc.fill_null(pc.list_value_length(batch.column(at)), 0)
        for part in _slices(sizes, 1 << 20):
            rows = batch.slice(part.start, part.stop - part.start)
            lists = rows.column(at)
            found = tokens.take(lists.flatten())  # the bytes of all tokens, one after another
            _, ends, text = found.buffers()
            ends = np.frombuffer(ends, "i4", len(found) + 1) if len(found) else np.zeros(1, "i4")
            rows_end = ends[np.cumsum([0, *sizes.to_pylist()[part]])]
            decoded = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(rows_end.tobytes()), text])
            decoded = pc.if_else(lists.is_valid(), decoded, None)
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ids stand for.

    They are UTF-8 wherever the ids are those of a whole text; ids cut off
    within a character give that character's first bytes. Null ids give null.
    """
    tokenizer = encoded.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))
    kept = [f for f in encoded.schema if f.name != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])
    names = [f.name for f in kept]
    return encoded.select(*names).mapInArrow(partial(_decode_batches, tokenizer, names.index(ids_col)), schema)

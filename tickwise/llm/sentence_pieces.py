"""SentencePiece ids of texts, and texts of ids, by a streaming Viterbi search.

A byte-pair SentencePiece model has exactly one segmentation of every prefix
of a text, and it can be recognised locally: neighbouring pieces must be ones
that the model's merges would not have joined or split otherwise. The search
therefore keeps, for each position, the last piece of that segmentation. Only
positions within the longest piece's length can still start a piece; once
their paths back meet in one boundary, everything before it is final, is put
out, and is forgotten. The ids equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_SHORT = 64  # characters of a word that is worth remembering
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class PieceModel:
    """Pieces in id order, their merge ranks and last merges, and the ids of single bytes."""

    digest: str
    pieces: list[str]
    ids: dict[str, int]
    rank: dict[str, int]
    halves: dict[str, tuple[str, str]]
    bytes: list[int]
    prefix: str
    word_bound: bool


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two halves that merging joins last to make ``piece``; None if merging never makes it."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = [(rank[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in rank]
        if not pairs:
            return None
        at = min(pairs)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1])


def load_pieces(path: str) -> PieceModel:
    """Read a ``.model`` file of a byte-pair model with byte fallback.

    Raises ``ValueError`` for model types or normalizers not supported here.
    """
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        raw = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(raw)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback or normalizer.precompiled_charsmap \
            or normalizer.remove_extra_whitespaces or not normalizer.escape_whitespaces \
            or {p.type for p in model.pieces} - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
        raise ValueError(f"{path} is not a byte-pair model with byte fallback and no normalization")
    normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == _NORMAL}
    order = {s: r for r, s in enumerate(sorted({s for _, s in normal.values()}, reverse=True))}
    rank = {p: order[s] for p, (_, s) in normal.items()}
    halves = {p: _last_merge(p, rank) for p in rank if len(p) > 1}
    made = {p: r for p, r in rank.items() if len(p) > 1 and halves[p]}
    values = [int(p.piece[3:5], 16) if p.type == _BYTE else -1 for p in model.pieces]
    return PieceModel(hashlib.sha256(raw).hexdigest(), ["" if p.type == _CONTROL else p.piece for p in model.pieces],
                      {p: i for p, (i, _) in normal.items()}, made, {p: halves[p] for p in made},
                      [values.index(b) for b in range(256)], SPACE if normalizer.add_dummy_prefix else "",
                      not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in made))


class _Memo(dict):
    """Values of short strings, each found once; starts anew when full. Long strings are not remembered."""

    def __init__(self, value: Callable[[str], bytes], limit: int):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, key: str) -> bytes:
        found = self.value(key)
        if len(key) <= _SHORT:
            if len(self) >= self.limit:
                self.clear()
            self[key] = found
        return found


class Codec:
    """Encodes and decodes; one per Python worker and model."""

    _made: dict[str, "Codec"] = {}
    remembered = 500_000

    def __init__(self, model: PieceModel):
        self.model, self.longest = model, max(map(len, model.rank), default=1)
        # What pieces begin with, and whether it is a piece itself.
        self.begins = {piece[:n]: piece[:n] in model.rank for piece in model.rank for n in range(2, len(piece) + 1)}
        self.joined = {piece[i - 1:i + 1] for piece in model.rank for i in range(1, len(piece))}
        self.texts = np.array(model.pieces, object)
        self.fits = lru_cache(200_000)(self._fits)
        self.byte_of = {i: b for b, i in enumerate(model.bytes)}
        self.broken: set[str] = set()
        self.packed = _Memo(self._pack, self.remembered)
        self.parts = _Memo(self._ids, self.remembered)
        self.words = _Memo(self._word, self.remembered)

    @classmethod
    def of(cls, model: PieceModel) -> "Codec":
        if model.digest not in cls._made:
            cls._made[model.digest] = cls(model)
        return cls._made[model.digest]

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as neighbours.

        Merges are undone, latest first; had the parts that face each other
        then been a better join than the merge just undone, they would have
        been joined instead.
        """
        rank, halves, bound = self.model.rank, self.model.halves, float("inf")
        while True:
            if rank.get(left + right, bound) < bound:
                return False
            left_rank, right_rank = rank.get(left, -1), rank.get(right, -1)
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                bound, left = left_rank, halves[left][1]
            else:  # of equal merges the left one comes first, so a join here would precede it
                bound, right = right_rank + 1, halves[right][0]

    def segment(self, text: str) -> Iterator[list[str]]:
        """The pieces of ``text``, in lists put out as soon as they are final."""
        begins, fits, size = self.begins, self.fits, len(text)
        last, done, check = {0: ""}, 0, 8 * self.longest
        for start in range(size):
            before = last.get(start)
            if before is None:  # no longer piece ends here
                before = last[start] = text[start - 1]
            for end in range(start + 2, size + 1):
                piece = text[start:end]
                whole = begins.get(piece)
                if whole is None:
                    break
                if whole and end not in last and (not start or fits(before, piece)):
                    last[end] = piece
            if start >= check:
                meet = self._meeting(last, start, max(last))
                yield self._path(last, done, meet)
                for gone in range(done, meet):
                    del last[gone]
                done, check = meet, start + 8 * self.longest
        if size not in last:
            last[size] = text[-1]
        yield self._path(last, done, size)

    @staticmethod
    def _meeting(last: dict[int, str], start: int, end: int) -> int:
        """The boundary in which the paths back from ``start`` and all ends found beyond it meet."""
        open_ = {start, *(p for p in range(start + 1, end + 1) if p in last)}
        while len(open_) > 1:
            latest = max(open_)
            open_.remove(latest)
            open_.add(latest - len(last[latest]))
        return open_.pop()

    @staticmethod
    def _path(last: dict[int, str], done: int, end: int) -> list[str]:
        pieces = []
        while end > done:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _ids(self, part: str) -> bytes:
        """The ids of a part that no path crosses; notes it in ``broken`` if its pieces don't give it back."""
        pieces = list(chain.from_iterable(self.segment(part)))
        if "".join(pieces) != part:
            self.broken.add(part)
        return b"".join(map(self.packed.__getitem__, pieces))

    def _pack(self, piece: str) -> bytes:
        """A piece's id, or those of its bytes; the latter must read back as the same character."""
        known, encoded = self.model.ids.get(piece), piece.encode()
        ids = [known] if known is not None else [self.model.bytes[b] for b in encoded]
        if (self.model.pieces[known] if known is not None else bytes(map(self.byte_of.get, ids)).decode()) != piece:
            self.broken.add(piece)
        return np.array(ids, "<i4").tobytes()

    def _word(self, word: str) -> bytes:
        # All paths meet between two characters that no piece holds side by side.
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        return b"".join([self.parts[word[a:b]] for a, b in pairwise([0, *cuts, len(word)])]) if cuts else self._ids(word)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        if not text:
            return b""
        text = self.model.prefix + text.replace(" ", SPACE)
        return b"".join(map(self.words.__getitem__, _WORD.findall(text) if self.model.word_bound else [text]))

    def restores(self, text: str) -> bool:
        """Whether decoding the ids of ``text``, which was just encoded, gives it back.

        Every word's pieces are held against the word when it is first met, so this only has to read the
        whole text again once one of them has failed.
        """
        if SPACE in text:
            return False
        return not self.broken or self.decode(np.frombuffer(self.encode(text), "<i4")) == text

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are not valid UTF-8 become U+FFFD."""
        pieces, byte_of = self.model.pieces, self.byte_of
        if len(ids) and (ids <= max(byte_of)).any():
            text = b"".join(bytes([byte_of[i]]) if i in byte_of else pieces[i].encode()
                            for i in ids.tolist()).decode("utf-8", "replace")
        else:
            text = "".join(self.texts[ids])
        return text.removeprefix(self.model.prefix).replace(SPACE, " ")


def _encode_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = Codec.of(model.value)
    for batch in batches:
        packed, restored = [], []
        for text in batch.column(1).to_pylist():
            packed.append(codec.encode(text or ""))
            restored.append(codec.restores(text or ""))
        sizes = np.array([len(p) // 4 for p in packed], "i8")
        ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype("i4"),
                                       pa.array(np.frombuffer(b"".join(packed), "<i4")))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), ids, pa.array(restored)],
                                         ["id", "n_tokens", "ids", "restored"])


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's piece ids, and whether decoding them gives the text back.

    A null or empty text has no ids. ``restored`` is false only for texts that
    hold the model's own space mark, which decodes to a space.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("restored", T.BooleanType())])
    return docs.select(id_col, text_col).mapInArrow(partial(_encode_batches, model), schema)


def _decode_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = Codec.of(model.value)
    for batch in batches:
        texts = [None if ids is None else codec.decode(np.array(ids, "i4")) for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def decode_ids(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The ``text`` of every row's piece ids; null ids give a null text."""
    model = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    schema = T.StructType([T.StructField(id_col, encoded.schema[id_col].dataType),
                           T.StructField("text", T.StringType())])
    return encoded.select(id_col, ids_col).mapInArrow(partial(_decode_batches, model), schema)

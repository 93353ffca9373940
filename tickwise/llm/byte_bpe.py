"""Token counts and ids of a byte-level BPE tokenizer file, by whole-token lookup.

Most words of a text are single vocabulary entries. ``load_vocabulary``
proves once, on the driver, which entries encode alone as exactly one token;
tasks look those up directly and run the merges only for the rest, whose
results they remember. Results equal those of the ``tokenizers`` library for
the same file, special strings inside a text included.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How byte-level BPE files divide a text before merging (a published format).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before anything but white space starts a word; other white space never joins what precedes it.
_WORD_START = re.compile(r" (?=\S)")
_JOINED_SPACE = re.compile(r" (?:\s|\Z)")
_OTHER_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's entries, and those proven to encode alone as one token."""

    digest: str
    ranks: dict[bytes, int]
    special: dict[str, int]
    whole: dict[str, int]


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    other = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(other)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file of a byte-level BPE model.

    Raises ``ValueError`` for files with features that change the result and
    are not supported here: normalizers, a leading-space option, added tokens
    that absorb white space, or merges out of id order.
    """
    with open(path, encoding="utf-8") as file:
        raw = file.read()
    spec = json.loads(raw)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"], before.get("type"), before.get("add_prefix_space")) != ("BPE", "ByteLevel", False) \
            or spec["normalizer"] or not before.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE file")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} has added tokens that absorb their surroundings")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = _byte_names()
    ranks = {bytes(names[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} lists its merges out of id order")
    encoding = tiktoken.Encoding("proof", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    whole = {}
    for token, i in ranks.items():
        text = token.decode("utf-8", "ignore")
        if text.encode() == token and encoding.encode_ordinary(text) == [i]:
            whole[text] = i
    return Vocabulary(hashlib.sha256(raw.encode()).hexdigest(), ranks, special, whole)


class _Memo(dict):
    """Values of words that follow a space; starts anew from the whole tokens when full.

    Where white space other than the leading space follows a word, the word is looked up and only the
    rest is encoded. Long words are not remembered.
    """

    def __init__(self, value, whole: dict, limit: int = 400_000):
        super().__init__(whole)
        self.value, self.whole, self.limit = value, whole, limit

    def __missing__(self, word: str):
        space = _OTHER_SPACE.search(word)
        if space and space.start():
            return self[word[:space.start()]] + self.value(word[space.start():])
        found = self.value(" " + word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.whole)
            self[word] = found
        return found


class Encoder:
    """Encodes texts; one per Python worker and vocabulary."""

    _made: dict[str, "Encoder"] = {}

    def __init__(self, vocabulary: Vocabulary):
        self.encoding = tiktoken.Encoding(vocabulary.digest, pat_str=SPLIT, mergeable_ranks=vocabulary.ranks,
                                          special_tokens=vocabulary.special)
        self.special_ids = vocabulary.special
        longest_first = sorted(map(re.escape, vocabulary.special), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(longest_first)})")
        led = {t[1:]: i for t, i in vocabulary.whole.items()
               if t[:1] == " " and len(t) > 1 and t == t.rstrip() and not t[1].isspace()}
        self.counts = _Memo(lambda s: len(self.encoding.encode_ordinary(s)), dict.fromkeys(led, 1))
        self.packed = _Memo(lambda s: _pack(self.encoding.encode_ordinary(s)),
                            {t: _pack([i]) for t, i in led.items()})

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Encoder":
        if vocabulary.digest not in cls._made:
            cls._made[vocabulary.digest] = cls(vocabulary)
        return cls._made[vocabulary.digest]

    def _parts(self, text: str) -> list[str]:
        """The text between special strings, and these strings, in turn."""
        return self.special.split(text) if any(s in text for s in self.special_ids) else [text]

    def count(self, text: str) -> int:
        parts, total = self._parts(text), 0
        for part in parts[::2]:
            first, *words = _words(part)
            total += self.counts.value(first) + sum(map(self.counts.__getitem__, words))
        return total + len(parts) // 2

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        packed = []
        for i, part in enumerate(self._parts(text)):
            if i % 2:
                packed.append(_pack([self.special_ids[part]]))
            else:
                first, *words = _words(part)
                packed += [self.packed.value(first), *map(self.packed.__getitem__, words)]
        return b"".join(packed)


def _words(text: str) -> list[str]:
    """The text cut where a space starts a word; without joined spaces, plain splitting does the same faster."""
    return _WORD_START.split(text) if _JOINED_SPACE.search(text) else text.split(" ")


def _pack(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


def _count_batches(vocabulary, limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = Encoder.of(vocabulary.value)
    for batch in batches:
        ids, texts = batch.columns
        counts = pa.array([encoder.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())
        size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([ids, size, counts, pc.greater(counts, limit)],
                                         ["id", "n_bytes", "n_tokens", "over_limit"])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 size and token count of every text, and whether it has more than ``limit`` tokens.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted
    row by row; an empty table gives an empty result.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
                           T.StructField("over_limit", T.BooleanType())])
    return docs.select(id_col, text_col).mapInArrow(partial(_count_batches, vocabulary, limit), schema)

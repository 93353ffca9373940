"""Finds credentials in texts, and blanks them.

An Aho-Corasick automaton finds the few places that hold a credential
keyword; regular expressions are tried only there, anchored at the keyword.
Tokens of formats that embed a checksum count only if it is right. Long
hexadecimal strings have no keyword and are searched for directly.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checked")
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Six last characters: CRC-32 of the thirty before, in base 62.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
            "api_key": "assign", "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked",
            "ghs_": "checked", "ghr_": "checked", "npm_": "checked"}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])


def checksum(body: str) -> str:
    """The six base-62 digits that end a checksummed token with this body."""
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of every credential, in code points, in order.

    Matches of one kind never overlap: a match that turns out too short, or
    whose checksum is wrong, still uses up its characters.
    """
    lower = text.lower() if text.isascii() else text.encode().lower().decode()
    spans, used = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in keywords.iter(lower):
        start = last - length + 1
        if start < used[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        used[kind] = match.end()
        if kind == "assign" and len(match[2]) >= 6 or kind == "access" and len(match[0]) >= 20 \
                or kind == "checked" and checksum(match[1]) == match[2]:
            spans.append((start, KINDS.index(kind), match.end()))
    spans += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def blank_secrets(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """The text with every stretch covered by spans replaced by one ``mark``."""
    kept, at = [], 0
    for start, _, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keywords = _automaton()
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text or "", keywords)]
                 for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The credential ``spans`` (kind, start, end in code points) of every text.

    A null or empty text has none; repeated rows are scanned row by row.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("spans", T.ArrayType(SPAN))])
    return docs.select(id_col, text_col).mapInArrow(_scan, schema)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns of ``docs``, with ``mark`` in place of every credential.

    Null texts stay null; texts without credentials stay as they are.
    """
    place = docs.columns.index(text_col)

    def blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = _automaton()
        for batch in batches:
            texts = [t and blank_secrets(t, find_secrets(t, keywords), mark) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(blank, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of the three basic kinds, the digest of their spans, and all spans, per document."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter(spans, lambda s: s["kind"] != "checked")
    return scan_secrets(docs).select("doc_id", count("assign"), count("access"), count("hex"),
                                     F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(spans).alias("spans"))

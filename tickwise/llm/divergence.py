"""Which sources of a language use other words than the rest, and which words.

Words are counted per source in one pass; a word's share of a source is
smoothed, so words that a source lacks have a small share too. Two
distributions are compared by the sum of squared differences of their shares
over the second one's share, in integers.

A source's most telling words are ranked without sorting its vocabulary. A
word that is more frequent in the source, rarer in the language and earlier in
the alphabet than another one ranks before it, whatever the totals are. Each
partition therefore keeps only words that fewer than ``k`` others of it
dominate so (their skyband), and the exact ranking is over what all partitions kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import fresh_dir

WHOLE = 1_000_000_000  # a share of 1

# Letters A-Z in lower case; all other ASCII characters but a-z part words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _words(text: str, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text, those of about ``size`` bytes at a time."""
    data, at = text.encode().translate(_LETTERS), 0
    while at < len(data):
        end = data.find(b" ", at + size)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every word by language and source, for each batch; the empty word stands for the source."""
    for batch in batches:
        uses, docs = {}, {}
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = Counter()
            for words in _words(text or ""):
                own.update(words)
            key = lang or "", source or ""
            uses.setdefault(key, Counter({b"": 0})).update(own)
            docs.setdefault(key, Counter({b"": 0})).update(own.keys())
        for (lang, source), counts in uses.items():
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(n, "i4"))), pa.array([source]).take(pa.array(np.zeros(n, "i4"))),
                 pa.array(counts, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                 pa.array(map(docs[lang, source].__getitem__, counts), pa.int64())], ["lang", "source", "term", "n", "docs"])


def _share(n: Column, total: Column) -> Column:
    """1 + floor(WHOLE * (n + 1) / total); the product may exceed 64 bits."""
    return F.call_function("div", (n + 1).cast("decimal(19,0)") * F.lit(WHOLE), total.cast("decimal(19,0)")) + 1


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays, three digits at a time."""
    rest, share = n + 1, 0
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def _undominated(rows: pa.Table, k: int) -> pa.Table:
    """The rows (``term``, ``n``, ``usual``) that fewer than ``k`` others dominate.

    In the order used here a row's dominators stand before it. If it has
    ``k`` of them, ``k`` of those that are kept dominate it too, so only those count.
    """
    rows = rows.sort_by([("n", "descending"), ("usual", "ascending"), ("term", "ascending")])
    usual, alphabet = rows["usual"].to_numpy(), np.empty(len(rows), "i8")
    alphabet[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
    kept = np.empty(0, "i8")
    for at in range(0, len(rows), 1024):
        new = np.arange(at, min(at + 1024, len(rows)))
        beaten = np.zeros(len(new), "i8")
        for others in (kept[:1024], kept[1024:], None):  # the first ones beat most of them
            others, row = new if others is None else others, new[:, None]
            beaten += np.count_nonzero((usual[others] <= usual[row]) & (alphabet[others] < alphabet[row]) & (others < row), axis=1)
            new, beaten = new[beaten < k], beaten[beaten < k]
        kept = np.concatenate([kept, new])
    return rows.take(kept)


def _skybands(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of a partition's words for each source."""
    bands, waiting = {}, {}
    names = ["term", "n", "usual"]

    def settle(key: tuple[str, str]) -> None:
        parts = [*([bands[key]] if key in bands else []), *waiting.pop(key, [])]
        bands[key] = _undominated(pa.concat_tables(parts).combine_chunks(), k)

    for batch in batches:
        keys = [batch[c].dictionary_encode() for c in ("lang", "source")]
        group = keys[0].indices.to_numpy().astype("i8") * len(keys[1].dictionary) + keys[1].indices.to_numpy()
        order = np.argsort(group, kind="stable")
        rows = pa.Table.from_batches([batch]).select(names).take(order)
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(order)]):
            lang, source = divmod(int(group[order[start]]), len(keys[1].dictionary))
            key = keys[0].dictionary[lang].as_py(), keys[1].dictionary[source].as_py()
            waiting.setdefault(key, []).append(rows.slice(start, stop - start))
            if sum(map(len, waiting[key])) > max(8192, len(bands.get(key, ()))):
                settle(key)
    for key in list(waiting):
        settle(key)
    for (lang, source), band in bands.items():
        for part in band.combine_chunks().to_batches():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), pa.array([source] * len(part), pa.string()),
                                              *part.columns], ["lang", "source", *names])


def _distances(words: pa.Table, totals: pa.Table) -> pa.Table:
    """What the words of one block add to the distance of every ordered pair of a language's sources."""
    sources, size = totals["source"].combine_chunks(), len(totals)
    whole = totals["total"].to_numpy() + totals["kept"].to_numpy()
    term = pc.dictionary_encode(words["term"].combine_chunks()).indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term, source = term[order], pc.index_in(words["source"].combine_chunks(), value_set=sources).to_numpy()[order]
    n, found = words["n"].to_numpy()[order], np.zeros((size, size), "i8")
    step = max(1, (1 << 20) // size)
    for first in range(0, int(term[-1]) + 1 if len(term) else 0, step):
        part = slice(*np.searchsorted(term, [first, first + step]))
        counts = np.zeros((min(step, int(term[-1]) + 1 - first), size), "i8")
        counts[term[part] - first, source[part]] = n[part]
        shares = _shares(counts, whole)
        for own in range(size):
            apart = shares[:, own:own + 1] - shares
            found[own] += (apart * apart // shares).sum(axis=0)
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    return pa.table({"lang": totals["lang"].take(pa.array(one)), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": found[one, other]})


def audit_sources(docs: DataFrame, least_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text", block: int = 50_000) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how each source differs from its language.

    Part ``pair`` ranks the language's other sources by their distance from
    this one, part ``term`` the ``top`` words that the source uses more than its
    language does. Only words in ``least_docs`` documents of the language
    count. Ranks start at 1; equal values stand in UTF-8 order. Null languages,
    sources and texts are taken as empty; repeated rows count each time. A
    language with a single source has no pairs, one without words that
    count has pairs at distance 0. An empty table gives no rows.

    Words are compared in blocks of about ``block``; within one, a task
    holds a part of the table of shares by word and source.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "divergence")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    counts = stored(docs.select(lang_col, source_col, text_col)
                    .mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    same = Window.partitionBy("lang", "term")
    words = stored(counts.where("term != ''").select("lang", "source", "term", "n", F.sum("n").over(same).alias("usual"),
                                                     F.sum("docs").over(same).alias("docs"),
                                                     (F.min("source").over(same) == F.col("source")).alias("first"))
                   .where(F.col("docs") >= least_docs).drop("docs"), "words")
    by_lang = words.groupBy("lang").agg(F.count_if("first").alias("kept"), F.sum("n").alias("lang_total"))
    by_source = words.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    totals = stored(counts.where("term = ''").select("lang", "source").join(by_source, ["lang", "source"], "left")
                    .join(by_lang, "lang", "left").na.fill(0), "totals")

    blocks = 1 + (totals.agg(F.max("kept")).first()[0] or 0) // block
    filed = words.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).select("lang", "block", "source", "term", "n")
    sides = totals.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    pairs = filed.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")) \
        .applyInArrow(_distances, "lang string, source string, item string, value bigint") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    bands = words.select("lang", "source", "term", "n", "usual").mapInArrow(
        partial(_skybands, top), "lang string, source string, term string, n bigint, usual bigint")
    p, q = _share(F.col("n"), F.col("total") + F.col("kept")), _share(F.col("usual"), F.col("lang_total") + F.col("kept"))
    apart = F.col("p") - F.col("q")
    terms = bands.join(totals, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q") \
        .select("lang", "source", F.col("term").alias("item"), F.call_function("div", apart * apart, F.col("q")).alias("value"))

    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": F.row_number().over(ranks)}).select(*columns).unionByName(
        terms.withColumns({"part": F.lit("term"), "rank": F.row_number().over(ranks)}).where(F.col("rank") <= top).select(*columns))

"""Tells well-formed text from junk with a Kneser-Ney language model.

Every text of the trusted documents is counted as sequences of five
characters. Documents are filed in blocks; a block asks once for each sequence
it holds, so even the most frequent one is joined no more often than there are
blocks, and the model may grow with the trusted text. A document is rejected
when its perplexity lies outside what nearly all trusted documents of its
language show at its length: above it for noise, below it for text without
variety.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.chunks import brief_shuffles, frugal, load_chunk, working_folder
from tickwise.session import fresh_dir

ORDER = 5
PACKED = "_block int, rows binary"


@frugal
def _pack(batches: Iterator[pa.RecordBatch], size: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of each ``_block``, compressed together whenever about ``size`` bytes have come."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks().sort_by("_block").combine_chunks()
        blocks, at = np.unique(table["_block"].to_numpy(), return_index=True)
        rows = []
        for start, end in zip(at, [*at[1:], len(table)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as out:
                out.write_table(table.slice(start, end - start))
            rows.append(sink.getvalue().to_pybytes())
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(rows, pa.binary())], ["_block", "rows"])

    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield packed(held)
            held, total = [], 0
    if total:
        yield packed(held)


def _unpack(packed: pa.Table) -> pa.Table:
    return pa.concat_tables(load_chunk(rows) for rows in packed["rows"].to_pylist())


def _characters(text: str) -> np.ndarray:
    """The code points; spaces stand before the text."""
    return np.frombuffer((" " * (ORDER - 1) + text).encode("utf-32-le"), "u4")


def _codes(characters: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every sequence of ``ORDER`` characters."""
    n = len(characters) - ORDER + 1
    codes = np.zeros(n, "u8")
    for at in range(ORDER):
        codes ^= characters[at:at + n]
        codes *= np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
    return codes


def _batches_of(rows: Iterator[tuple], size: int = 1 << 20) -> Iterator[list[tuple]]:
    """Rows that end in a text, in lists of about ``size`` characters."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def _strings(characters: np.ndarray) -> pa.Array:
    """Rows of code points as strings."""
    sizes = 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)
    ends = np.cumsum([0, *sizes.sum(axis=1)], dtype="i4")
    text = characters.tobytes().decode("utf-32-le").encode()
    return pa.StringArray.from_buffers(len(characters), pa.py_buffer(ends.tobytes()), pa.py_buffer(text))


def _merged(codes: np.ndarray, counts: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each code once, with the sum of its counts and its characters."""
    found = pa.array(codes).dictionary_encode()
    place, at = found.indices.to_numpy(), np.empty(len(found.dictionary), "i8")
    at[place] = np.arange(len(place))  # any place of each code
    return found.dictionary.to_numpy(), np.bincount(place, counts, len(at)), characters[at]


@frugal
def _ask(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """The different sequences of a block and their number in trusted text."""
    if not len(docs):
        return pa.table({})
    docs = _unpack(docs)
    known = pc.is_in(docs["_id"], value_set=trusted["_trusted"].combine_chunks()).to_pylist()
    rows, parts = ((k, t) for k, t in zip(known, docs["text"].to_pylist()) if t), []
    for batch in _batches_of(rows):
        texts = [_characters(text) for _, text in batch]
        lengths = [len(t) - ORDER + 1 for t in texts]
        starts = np.arange(sum(lengths)) + (ORDER - 1) * np.repeat(np.arange(len(texts)), lengths)
        joined = np.lib.stride_tricks.sliding_window_view(np.concatenate(texts), ORDER)[starts]
        parts.append(_merged(np.concatenate([_codes(t) for t in texts]), np.repeat([k for k, _ in batch], lengths).astype("f8"), joined))
        if len(parts) == 4:  # batches share most of their sequences
            parts = [_merged(*(np.concatenate(side) for side in zip(*parts)))]
    if not parts:
        return pa.table({"_block": pa.array([], pa.int32()), "gram": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    _, counts, characters = _merged(*(np.concatenate(side) for side in zip(*parts)))
    return pa.table({"_block": np.full(len(counts), docs["_block"][0].as_py(), "i4"), "gram": _strings(characters), "n": counts.astype("i8")})


def _discount(n: Column, of: list[int]) -> Column:
    """Modified Kneser-Ney: what a count of 1, 2 or more gives to the lower order, by how many counts are 1 to 4."""
    of = [max(1, x) for x in of]
    share = of[0] / (of[0] + 2 * of[1])
    one, two, more = (min(max(k - (k + 1) * share * of[k] / of[k - 1], 0.1), k) for k in (1, 2, 3))
    return F.when(n == 0, 0.0).when(n == 1, float(one)).when(n == 2, float(two)).otherwise(float(more))


def fit(counts: DataFrame, folder: str) -> DataFrame:
    """``gram``, ``n`` and ``loss``: minus the log-probability of its last character after the others.

    ``unseen`` is the loss without the text, if there is only one, that has the sequence.

    ``counts`` has every ``gram`` that is asked for and its number ``n`` in trusted text, which may be 0.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    levels = [counts]
    for order in range(ORDER - 1, 0, -1):  # below the top, how many different characters come before
        levels.append(stored(levels[-1].groupBy(F.substring("gram", 2, order).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")),
                             f"counts-{order}"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        of = level.agg(F.count("*"), *(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
        n, total, rest = F.col("n"), F.col("total"), F.col("rest")
        context = Window.partitionBy(F.substring("gram", 1, order - 1))
        rows = level.select("gram", "n", F.sum("n").over(context).alias("total"), F.sum(_discount(n, of[1:])).over(context).alias("rest"))
        base = F.lit(1 / max(1, of[0]))
        rows = rows.withColumns({"below": base, "below_alone": base}) if lower is None else \
            rows.join(lower.select(F.col("gram").alias("end"), F.col("p").alias("below"), F.col("alone").alias("below_alone")),
                      F.substring("gram", 2, order - 1) == F.col("end"))

        def chance(n: Column, total: Column, rest: Column, below: Column) -> Column:
            return F.when(total > 0, (n - _discount(n, of[1:]) + rest * below) / total).otherwise(below)

        # Without the only text that has the sequence, each lower order has one kind less.
        left = F.lit(0) if order == ORDER else F.greatest(n - 1, F.lit(0))
        alone = chance(left, total - n + left, rest - _discount(n, of[1:]) + _discount(left, of[1:]),
                       F.when(left == 0, F.col("below_alone")).otherwise(F.col("below")))
        lower = stored(rows.select("gram", "n", chance(n, total, rest, F.col("below")).alias("p"), alone.alias("alone")), f"model-{order}")
    return lower.select("gram", "n", *((-F.log(c)).cast("float").alias(name) for c, name in (("p", "loss"), ("alone", "unseen"))))


@frugal
def _score(docs: pa.Table, model: pa.Table) -> pa.Table:
    """The documents of one block with their perplexity, and whether they are trusted.

    ``model`` has the block's sequences and, in rows of their own, its trusted
    documents. What a trusted text alone holds counts as unseen there; else these
    texts would look more regular than equally good ones.
    """
    if not len(docs):
        return pa.table({})
    docs = _unpack(docs)
    is_known = pc.is_in(docs["_id"], value_set=model["_trusted"].drop_null().combine_chunks())
    model = model.filter(pc.is_valid(model["rows"]))
    model = _unpack(model) if len(model) else pa.table({"gram": pa.array([], pa.string()), "n": [], "loss": [], "unseen": []})
    codes = np.concatenate([np.zeros(0, "u8"), *(_codes(np.frombuffer("".join(part.to_pylist()).encode("utf-32-le"), "u4"))[::ORDER]
                                                 for at in range(0, len(model), 100_000) for part in [model["gram"].slice(at, 100_000)])])
    times, loss, unseen = (model[c].to_numpy() for c in ("n", "loss", "unseen"))
    found: list[float | None] = [None] * len(docs)
    codes = pa.array(codes)
    texts = ((row, known, text) for row, (known, text) in enumerate(zip(is_known.to_pylist(), docs["text"].to_pylist())) if text)
    for rows in _batches_of(texts):
        parts = [_codes(_characters(text)) for _, _, text in rows]
        lengths = np.array([len(p) for p in parts])
        place = pc.index_in(pa.array(np.concatenate(parts)), value_set=codes).to_numpy()
        losses = loss[place].astype("f8")
        own = np.flatnonzero(np.repeat([known for _, known, _ in rows], lengths))
        if len(own):
            pair = pa.array(np.repeat(np.arange(len(rows)), lengths)[own] * len(codes) + place[own]).dictionary_encode().indices.to_numpy()
            alone = own[np.bincount(pair)[pair] >= times[place[own]]]
            losses[alone] = unseen[place[alone]]
        means = np.add.reduceat(losses, np.cumsum(lengths) - lengths) / lengths
        for (row, _, _), mean in zip(rows, means):
            found[row] = float(np.exp(mean))
    return docs.drop_columns(["_block", "_id"]).append_column("_known", is_known).append_column("_perplexity", pa.array(found, pa.float64()))


def score(docs: DataFrame, trusted: DataFrame, folder: str, block: int = 24 << 20) -> DataFrame:
    """``docs`` with ``_perplexity`` under a model of those that ``trusted`` names, and whether they are ``_known`` so.

    Blocks have about ``block`` bytes of text. A document's block follows
    from its id, so its label meets it there, and no join moves the text.
    Texts and the model's sequences move to their blocks in compressed packs.
    """
    spark, number = docs.sparkSession, F.col("doc_id").cast("string")
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int").alias("_block")
    placed = docs.select(*docs.columns, number.alias("_id"), place(F.coalesce(number, "text")))
    known = trusted.select(place("_trusted"), "_trusted")
    with working_folder(spark, "text-quality-counts") as counts:
        placed.select("_block", "_id", "text").mapInArrow(_pack, PACKED).groupBy("_block").cogroup(known.groupBy("_block")) \
            .applyInArrow(_ask, "_block int, gram string, n bigint").write.option("compression", "zstd").parquet(f"{counts}/asked")
        asked = spark.read.parquet(f"{counts}/asked")
        asked.groupBy("gram").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(f"{counts}/counts")
        asked.select("_block", "gram").join(fit(spark.read.parquet(f"{counts}/counts"), counts), "gram") \
            .mapInArrow(_pack, PACKED).write.parquet(f"{folder}/model")
    model = spark.read.schema(PACKED).parquet(f"{folder}/model")
    schema = T.StructType([*docs.schema, T.StructField("_known", T.BooleanType()), T.StructField("_perplexity", T.DoubleType())])
    return placed.mapInArrow(_pack, PACKED).groupBy("_block").cogroup(model.unionByName(known, allowMissingColumns=True).groupBy("_block")) \
        .applyInArrow(_score, schema)


def _bounds(known: DataFrame, tail: float) -> DataFrame:
    """Per language, and for all together under a null one: the usual log-perplexity and the bounds of ``_deviation``."""
    known = known.withColumn("_of", F.explode(F.array("_lang", F.lit(None).cast("string"))))
    usual = known.groupBy("_of").agg(F.percentile_approx(F.log("_perplexity"), 0.5, 10_000).alias("_usual"))
    return known.join(F.broadcast(usual.withColumnRenamed("_of", "_same")), F.col("_of").eqNullSafe(F.col("_same"))) \
        .groupBy("_of", "_usual").agg(F.percentile_approx(_deviation("_usual"), [tail, 1 - tail], 10_000).alias("_bounds"))


def _deviation(usual: str) -> Column:
    """Distance from the usual log-perplexity in units that do not depend on the length.

    A text's log-perplexity is a mean over its symbols, so it scatters with
    the inverse root of their number.
    """
    return (F.log("_perplexity") - F.col(usual)) * F.sqrt("_size")


def assess(docs: DataFrame, labels: DataFrame, tail: float = 0.002, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``_perplexity`` and ``_accepted``, and without ``text`` unless ``keep_text``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` names trusted documents (``quality`` 1,
    ``toxic`` 0), of which ``tail`` may lie beyond either bound of their
    language. The bounds are narrower the longer a text is. Languages without
    trusted documents use the bounds of all. Null and empty texts have no
    perplexity and are rejected.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "text-quality")
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id is not null").select(F.col("doc_id").cast("string").alias("_trusted")).distinct()
    with brief_shuffles(spark), working_folder(spark, "text-quality-model") as work:
        scored = score(docs, trusted, work).withColumns({"_lang": F.coalesce("lang", F.lit("")), "_size": F.length("text")})
        (scored if keep_text else scored.drop("text")).write.option("compression", "zstd").parquet(f"{folder}/scored")
    rows = spark.read.parquet(f"{folder}/scored")
    known = rows.where("_known and _perplexity is not null").select("_lang", "_size", "_perplexity")
    _bounds(known, tail).write.parquet(f"{folder}/bounds")
    bounds = spark.read.parquet(f"{folder}/bounds")
    every = bounds.where("_of is null").first() or {"_usual": 0.0, "_bounds": [float("-inf"), float("inf")]}
    low, high = (F.coalesce(F.col("_bounds")[i], F.lit(every["_bounds"][i])) for i in (0, 1))
    rows = rows.join(F.broadcast(bounds), F.col("_lang") == F.col("_of"), "left") \
        .withColumn("_usual", F.coalesce("_usual", F.lit(every["_usual"])))
    return rows.withColumn("_accepted", F.coalesce(_deviation("_usual").between(low, high), F.lit(False))) \
        .select(*[c for c in docs.columns if keep_text or c != "text"], "_perplexity", "_accepted")


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The well-formed documents, with the columns of ``docs``."""
    return assess(docs, labels).where("_accepted").select(*docs.columns)

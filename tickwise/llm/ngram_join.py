"""Exact similarity join of documents on their word shingles, by PartEnum signatures.

Two sets with a high Jaccard similarity differ in few elements. The element
domain is dealt into more parts than that, so the two sets agree on some part
entirely; the fingerprint of a set's elements in a part is its signature.
Sets of similar size use the same parts. Candidates that share a signature
are then compared in full, first with one hub per document: as most groups
turn out to be one component, few others remain. Of those, documents of
different components are compared that share one of their rarest elements,
first by how many elements they have in each of some parcels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.chunks import (Stretches, brief_shuffles, buckets_for, frugal, load_chunk, mix, store_chunks, word_hashes,
                                  working_folder)
from tickwise.llm.components import connected_components
from tickwise.session import fresh_dir

PROFILES = "doc_id bigint, chunk bigint, n_shingles bigint, high bigint, low bigint"
SIGNED = "bucket int, names binary, docs binary, sizes binary"
MET = "name bigint, doc_id bigint, n bigint"
BASE = 0xC2B2AE3D27D4EB4F
PARCELS = 128


class Bands:
    """Size bands, and into how many parts each deals the elements.

    Pairs belong to the band of their smaller set. Among ``parts`` parts such
    a pair differs in at most ``parts - 1 - spare`` of them, so ``spare`` parts
    may be empty in both sets without hiding the pair.
    """

    def __init__(self, percent: int, largest: int):
        self.first = [1]
        while self.first[-1] <= largest:
            self.first.append(max(self.first[-1] + 1, -(-self.first[-1] * 13 // 10)))
        if percent < 78:
            raise ValueError("for sets less similar, signatures are too many and too short")
        self.percent, self.spare, self.parts = percent, [], []
        for low, high in zip(self.first, self.first[1:]):
            sure = (100 - percent) * (high - 1) // percent + 1
            self.spare.append(self._spare(sure, low))
            self.parts.append(sure + self.spare[-1])
        self.first, self.spare, self.parts = (np.array(x) for x in (self.first, self.spare, self.parts))

    @staticmethod
    def _spare(sure: int, size: int) -> int:
        """So many spare parts that few sets of ``size`` elements leave more parts empty.

        Where less than one part is likely to be empty, none are spared.
        """
        spare = 0
        while True:
            empty = (sure + spare) * exp(-size / (sure + spare)) if sure > 1 else 0
            needed = ceil(empty + 2 * sqrt(empty)) if spare or empty > 0.9 else 0
            if needed <= spare:
                return spare
            if needed > size:
                raise ValueError("similarity too low for signatures")
            spare = needed

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each set's own band, and whether it can also be the larger set of a pair of the band before."""
        own = np.searchsorted(self.first, sizes, "right") - 1
        return own, (own > 0) & (sizes * self.percent <= 100 * (self.first[own] - 1))


class _Sets:
    """The shingle sets of a chunk's documents, one after another."""

    def __init__(self, table: pa.Table, words: int, id_col: str, text_col: str):
        self.ids = table[id_col].to_numpy()
        hashes = [word_hashes((t or "").encode().lower()) for t in table[text_col].to_pylist()]
        every, at, sets = Stretches(np.concatenate(hashes), BASE), 0, []
        for own in hashes:
            n = len(own)
            starts = np.arange(at, at + max(n - words + 1, min(n, 1)))
            sets.append(np.unique(every.at(starts, min(n, words))))
            at += n
        self.sets, self.sizes = sets, np.array([len(s) for s in sets])

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Two fingerprints of every set."""
        both = np.array([(mix(s + np.uint64(1)).sum(), mix(s + np.uint64(2)).sum()) for s in self.sets], "u8")
        return both[:, 0].astype("i8"), both[:, 1].astype("i8")


def _part_names(elements: np.ndarray, doc: np.ndarray, parts: np.ndarray, salt: np.ndarray) -> tuple:
    """Document, part and signature of every part, and whether it is empty. ``salt`` and ``parts`` are per document."""
    base = np.r_[0, np.cumsum(parts)]
    place = base[doc] + (mix(elements ^ salt[doc]) % parts[doc].astype("u8")).astype("i8")
    total = np.zeros(base[-1], "u8")
    np.add.at(total, place, mix(elements + np.uint64(3)))
    owner = np.repeat(np.arange(len(parts)), parts)
    part = np.arange(base[-1]) - base[owner]
    return owner, part, mix(total + mix(salt[owner] + part.astype("u8"))), np.bincount(place, minlength=base[-1]) == 0


def signatures(sets: list[np.ndarray], bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """``(set index, signature)`` such that sets similar enough share at least one signature."""
    sizes = np.array([len(s) for s in sets])
    own, also = bands.of(sizes)
    index = np.concatenate([np.flatnonzero(sizes > 0), np.flatnonzero(also & (sizes > 0))])
    band = np.concatenate([own[sizes > 0], own[also & (sizes > 0)] - 1])
    salt, owners, names = mix(band.astype("u8") + np.uint64(1)), [], []
    for depth in range(8):
        if not len(index):
            break
        chosen = [sets[i] for i in index]
        owner, part, name, empty = _part_names(
            np.concatenate(chosen), np.repeat(np.arange(len(index)), sizes[index]), bands.parts[band], salt)
        many = (np.bincount(owner[empty], minlength=len(index)) > bands.spare[band])[owner] & empty
        sent = ~empty | (many if depth == 7 else False)
        owners.append(index[owner[sent]])
        names.append(name[sent])
        # A set with too many empty parts may meet an equally sparse one only
        # there. Both deal their elements anew under each such part's name.
        index, band, salt = index[owner[many]], band[owner[many]], name[many]
    if not owners:
        return np.empty(0, "i8"), np.empty(0, "u8")
    return np.concatenate(owners), np.concatenate(names)


def _chunks(batches: Iterator[pa.RecordBatch], *of) -> Iterator[tuple[int, _Sets]]:
    for batch in batches:
        for chunk, _, rows in zip(*(c.to_pylist() for c in batch.columns)):
            yield chunk, _Sets(load_chunk(rows), *of)


@frugal
def _profile(of: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, own in _chunks(batches, *of):
        high, low = own.digests()
        yield pa.RecordBatch.from_arrays([pa.array(own.ids), pa.array(np.full(len(own.ids), chunk)), pa.array(own.sizes),
                                          pa.array(high), pa.array(low)], ["doc_id", "chunk", "n_shingles", "high", "low"])


@frugal
def _sign(of: tuple, bands: Bands, buckets: int, chunk: pa.Table, classes: pa.Table) -> pa.Table:
    """Signatures of the documents of a chunk that stand for a class, packed by bucket."""
    rows = []
    if len(chunk) and len(classes):
        texts = load_chunk(chunk["rows"][0].as_py())
        own = _Sets(texts.filter(pc.is_in(texts[of[1]], value_set=classes["class"].combine_chunks())), *of)
        _, first = np.unique(np.c_[own.digests()], axis=0, return_index=True)  # equal sets once
        first.sort()
        owner, names = signatures([own.sets[i] for i in first], bands)
        bucket = (names % np.uint64(buckets)).astype("i8")
        order = np.lexsort((owner, bucket))
        found, at = np.unique(bucket[order], return_index=True)
        for number, i in zip(found.tolist(), np.split(order, at[1:])):
            docs, sizes = np.unique(owner[i], return_counts=True)
            rows.append((number, names[i].tobytes(), own.ids[first[docs]].astype("i8").tobytes(), sizes.astype("<u4").tobytes()))
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                     **{name: pa.array([r[i] for r in rows], pa.binary()) for i, name in enumerate(("names", "docs", "sizes"), 1)}})


@frugal
def _meet(sent: pa.Table) -> pa.Table:
    """Signatures with several documents, those documents, and their number."""
    names = np.concatenate([np.frombuffer(n, "u8") for n in sent["names"].to_pylist()])
    docs = np.concatenate([np.repeat(np.frombuffer(d, "i8"), np.frombuffer(s, "<u4"))
                           for d, s in zip(sent["docs"].to_pylist(), sent["sizes"].to_pylist())])
    order = np.lexsort((docs, names))
    names, docs = names[order], docs[order]
    same = names[1:] == names[:-1]
    starts = np.flatnonzero(np.r_[True, ~same])
    times = np.diff(np.r_[starts, len(docs)])
    several = np.r_[False, same] | np.r_[same, False]
    return pa.table({"name": names[several].astype("i8"), "doc_id": docs[several], "n": np.repeat(times, times)[several]})


@frugal
def _sets_of(of: tuple, chunk: pa.Table, wanted: pa.Table) -> pa.Table:
    own, ids = _Sets(load_chunk(chunk["rows"][0].as_py()), *of) if len(chunk) and len(wanted) else None, wanted["doc_id"].to_numpy()
    place = np.searchsorted(own.ids, ids) if own else []
    return pa.table({"doc_id": ids, "elements": pa.array([own.sets[i].tobytes() for i in place], pa.binary())})


def _verify(percent: int, rows: pa.Table) -> pa.Table:
    """Members whose set is similar enough to the hub's, which is among the rows."""
    hub, linked = rows["hub"][0].as_py(), []
    center = np.frombuffer(rows["elements"][pc.index(rows["doc_id"], hub).as_py()].as_py(), "u8")
    for doc, packed in zip(rows["doc_id"].to_pylist(), rows["elements"].to_pylist()):
        own = np.frombuffer(packed, "u8")
        common = int((center[np.minimum(np.searchsorted(center, own), len(center) - 1)] == own).sum())
        if doc != hub and 100 * common >= percent * (len(own) + len(center) - common):
            linked.append(doc)
    return pa.table({"a": pa.array([hub] * len(linked), pa.int64()), "b": pa.array(linked, pa.int64())})


@frugal
def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many elements of every set fall in each of ``PARCELS`` parcels."""
    for batch in batches:
        sets = (np.frombuffer(e, "u8") for e in batch["elements"].to_pylist())
        counts = [np.bincount((s % np.uint64(PARCELS)).astype("i8"), minlength=PARCELS).astype("<u4").tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.binary())], ["doc_id", "outline"])


def _may_link(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs without those that have too few elements in the same parcels to be similar enough."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), "<u4").reshape(-1, PARCELS) for c in ("outline", "hub_outline"))
        most = np.minimum(a, b).sum(axis=1, dtype="i8")  # no more elements can be common
        near = 100 * most >= percent * (a.sum(axis=1, dtype="i8") + b.sum(axis=1, dtype="i8") - most)
        yield batch.select(["doc_id", "hub"]).filter(pa.array(near))


def _link_hubs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of ``doc_id`` and ``hub`` that are similar enough; a hub's are compared a thousand at a time.

    Hubs fetch their sets together with the others, so that all sets move only once for it.
    """
    shares = pairs.groupBy("hub").agg(F.ceil(F.count("*") / 1000).cast("int").alias("shares"))
    centers = shares.select("hub", F.explode(F.sequence(F.lit(1), "shares")).alias("share"), F.col("hub").alias("doc_id"))
    members = pairs.join(shares, "hub").select("hub", (F.pmod(F.xxhash64("doc_id"), "shares") + 1).cast("int").alias("share"), "doc_id")
    return members.union(centers).join(sets, "doc_id").groupBy("hub", "share").applyInArrow(
        lambda rows: _verify(percent, rows), "a bigint, b bigint")


def _of_open(sets: pa.Table, open_: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and sizes of those ``sets`` whose documents are ``open_``, and their elements one after another."""
    sets = sets.filter(pc.is_in(sets["doc_id"], value_set=open_["doc_id"].combine_chunks()))
    elements = np.frombuffer(b"".join(sets["elements"].to_pylist()), "i8")
    return sets["doc_id"].to_numpy(), pc.binary_length(sets["elements"]).to_numpy().astype("i8") // 8, elements


@frugal
def _tally(spans: int, sets: pa.Table, open_: pa.Table) -> pa.Table:
    """How many sets of a part have each element, packed by the span that the element lies in, of at least ``spans``."""
    elements, times = np.unique(_of_open(sets, open_)[2], return_counts=True)
    span = elements >> (64 - spans.bit_length())
    found, at = np.unique(span, return_index=True)
    return pa.table({"part": pa.array([open_["part"][0].as_py()] * len(found), pa.int32()), "span": found.astype("i4"),
                     "elements": pa.array([e.tobytes() for e in np.split(elements, at[1:])][:len(found)], pa.binary()),
                     "times": pa.array([t.astype("<u4").tobytes() for t in np.split(times, at[1:])][:len(found)], pa.binary())})


@frugal
def _total(tallies: pa.Table) -> pa.Table:
    """For the elements of each tally of a span, how many sets of all parts have them."""
    own = [np.frombuffer(e, "i8") for e in tallies["elements"].to_pylist()]
    _, place = np.unique(np.concatenate(own), return_inverse=True)
    often = np.bincount(place, np.frombuffer(b"".join(tallies["times"].to_pylist()), "<u4"))[place].astype("<u4")
    packed = [o.tobytes() for o in np.split(often, np.cumsum([len(o) for o in own])[:-1])]
    return pa.table({"part": tallies["part"], "span": tallies["span"], "often": pa.array(packed, pa.binary())})


@frugal
def _rank(percent: int, sets: pa.Table, known: pa.Table) -> pa.Table:
    """The rarest elements of a part's sets. ``known`` has its totals and, in rows of their own, its open documents."""
    open_ = known.filter(pc.is_valid(known["doc_id"])).sort_by("doc_id")
    ids, sizes, elements = _of_open(sets, open_)
    totals = known.filter(pc.is_valid(known["span"])).sort_by("span")["often"].to_pylist()
    often = np.frombuffer(b"".join(totals), "<u4")[np.unique(elements, return_inverse=True)[1]]
    doc = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((elements, often, doc))
    at = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = at < (sizes * (100 - percent) // 100 + 1)[doc]
    chosen, at = order[kept], at[kept]
    component = open_["component"].to_numpy()[np.searchsorted(open_["doc_id"].to_numpy(), ids)]
    return pa.table({"doc_id": ids[doc[chosen]], "component": component[doc[chosen]], "size": sizes[doc[chosen]].astype("i4"),
                     "at": at.astype("i4"), "often": often[chosen].astype("i4"), "element": elements[chosen]})


def _rarest(docs: DataFrame, sets: DataFrame, percent: int, folder: str, at_once: int = 4_000_000) -> DataFrame:
    """The rarest elements of ``docs``, as many as a set can hold before the first that it shares with a similar one.

    ``at`` is an element's place in its set, rarest first; all sets sort their elements alike. Sets are dealt
    into parts of about ``at_once`` elements, and a part asks once for each element it has, so elements
    never move as rows of their own.
    """
    spark = docs.sparkSession
    total = (sets.agg(F.sum(F.octet_length("elements"))).first()[0] or 0) // 8
    parts = max(1 + total // at_once, int(spark.conf.get("spark.sql.shuffle.partitions")))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part")
    dealt, open_ = sets.select(part, "doc_id", "elements"), docs.select(part, "doc_id", "component")
    dealt.groupBy("part").cogroup(open_.groupBy("part")) \
        .applyInArrow(lambda s, o: _tally(parts, s, o) if len(o) else pa.table({}), "part int, span int, elements binary, times binary") \
        .groupBy("span").applyInArrow(_total, "part int, span int, often binary") \
        .write.option("compression", "zstd").parquet(f"{folder}/often")
    often = spark.read.schema("part int, span int, often binary").parquet(f"{folder}/often")
    return dealt.groupBy("part").cogroup(often.unionByName(open_, allowMissingColumns=True).groupBy("part")) \
        .applyInArrow(lambda s, k: _rank(percent, s, k) if len(k) else pa.table({}),
                      "doc_id bigint, component bigint, size int, at int, often int, element bigint")


def _link_rest(groups: DataFrame, sets: DataFrame, percent: int, folder: str, at_once: int = 100_000_000) -> DataFrame:
    """Links between the components that meet in a group (``name``, ``doc_id``, ``component``).

    Similar sets share one of their rarest elements. Sets that differ much from the text they stem from
    have enough elements of their own there, so they are not compared with all its other copies. Few pairs
    pass the comparison of outlines, so few sets move. Pairs are made about ``at_once`` at a time, which
    bounds what is stored on the way.
    """
    spark, n = groups.sparkSession, F.col("n")
    groups.select("doc_id", "component").distinct().write.parquet(f"{folder}/open")
    _rarest(spark.read.parquet(f"{folder}/open"), sets, percent, folder).write.parquet(f"{folder}/rarest")
    rarest = spark.read.parquet(f"{folder}/rarest")
    # Of elements that the same documents share, the rarest does.
    mark = F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("mark")
    once = rarest.groupBy("often", "element").agg(F.count("*").alias("n"), mark, F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x != y").groupBy("n", "mark").agg(F.min(F.struct("often", "element")).alias("first"))
    # A large group's pairs are made in several shares.
    rarest.drop("often").join(once.select("first.element", "n", F.ceil(n * n / 20_000_000).cast("int").alias("shares")), "element") \
        .write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    sets.mapInArrow(_outlines, "doc_id bigint, outline binary").write.parquet(f"{folder}/outlines")
    outlines = spark.read.schema("doc_id bigint, outline binary").parquet(f"{folder}/outlines")
    rounds = 1 + int((groups.agg(F.sum(n / 2)).first()[0] or 0) // at_once)
    others = groups.select("element", F.col("doc_id").alias("hub"), F.col("component").alias("hub_component"), F.col("at").alias("hub_at"),
                           F.col("size").alias("hub_size"), F.explode(F.sequence(F.lit(1), "shares")).alias("share"))
    common = F.least(F.col("size") - F.col("at"), F.col("hub_size") - F.col("hub_at")).cast("long")  # if this is the first, no more are
    for turn in range(rounds):
        own = groups.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn) \
            .withColumn("share", (F.pmod(F.hash("doc_id"), "shares") + 1).cast("int"))
        pairs = own.join(others, ["element", "share"]).where(
            (F.col("hub") < F.col("doc_id")) & (F.col("component") != F.col("hub_component"))
            & (common * (100 + percent) >= (F.col("size").cast("long") + F.col("hub_size")) * percent)).select("doc_id", "hub").distinct()
        pairs.join(outlines, "doc_id").join(outlines.toDF("hub", "hub_outline"), "hub") \
            .mapInArrow(partial(_may_link, percent), "doc_id bigint, hub bigint").write.parquet(f"{folder}/near/turn={turn}")
    return _link_hubs(spark.read.schema("doc_id bigint, hub bigint").parquet(f"{folder}/near"), sets, percent)


def _hubs(met: DataFrame) -> DataFrame:
    """For every document the one that meets others most often, of those that share a signature with it (``doc_id``, ``hub``).

    The text that copies stem from is closer to them than they are to each other.
    """
    known = met.groupBy("doc_id").agg(F.sum("n").alias("times"))
    rank = F.struct("times", (-F.col("doc_id")).alias("last"))
    ranked = met.join(known, "doc_id").select("name", "doc_id", rank.alias("rank"))
    best = ranked.groupBy("name").agg(F.max("rank").alias("best"))
    return ranked.join(best, "name").groupBy("doc_id").agg((-F.max("best")["last"]).alias("hub")).where("hub != doc_id")


def _meetings(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str, folder: str, profiles_at: str) -> DataFrame:
    """Every document with its class of equal sets.

    Writes ``met`` (``name``, ``doc_id``, ``n``), the signatures that classes share, and ``sets``, the shingles
    of those classes, to ``folder``. Copies send no signatures: one document does for its class. The texts are
    stored only until then.
    """
    spark, of = docs.sparkSession, (words, id_col, text_col)
    with working_folder(spark, "ngram-texts") as texts:
        chunks = store_chunks(docs.select(id_col, text_col), f"{texts}/chunks", id_col, text_col)
        chunks.mapInArrow(partial(_profile, of), PROFILES).write.parquet(profiles_at)
        profiles = spark.read.schema(PROFILES).parquet(profiles_at)
        # Documents with equal sets form a class, which its smallest document stands for.
        least = profiles.where("n_shingles > 0").groupBy("high", "low").agg(F.min(F.struct("doc_id", "chunk")).alias("least"))
        classes = least.select("high", "low", F.col("least.doc_id").alias("class"), "least.chunk")
        classed = profiles.join(classes.drop("chunk"), ["high", "low"], "left")

        bands, buckets = Bands(percent, profiles.agg(F.max("n_shingles")).first()[0] or 1), buckets_for(chunks, 4_000_000)
        chunks.groupBy("chunk").cogroup(classes.select("chunk", "class").groupBy("chunk")) \
            .applyInArrow(lambda c, k: _sign(of, bands, buckets, c, k), SIGNED) \
            .groupBy("bucket").applyInArrow(_meet, MET).write.parquet(f"{folder}/met")
        met = spark.read.schema(MET).parquet(f"{folder}/met")
        wanted = met.select("doc_id").distinct().join(profiles.select("doc_id", "chunk"), "doc_id")
        chunks.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(
            lambda c, w: _sets_of(of, c, w), "doc_id bigint, elements binary").write.parquet(f"{folder}/sets")
    return classed


def _components(spark: SparkSession, percent: int, folder: str) -> DataFrame:
    """The components (``class``, ``component``) of the classes whose signatures and sets lie in ``folder``."""
    met = spark.read.schema(MET).parquet(f"{folder}/met")
    sets = spark.read.schema("doc_id bigint, elements binary").parquet(f"{folder}/sets")
    _link_hubs(_hubs(met), sets, percent).write.parquet(f"{folder}/links")
    links = spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links")
    components = connected_components(links).toDF("doc_id", "component")
    # Only groups that are not yet one component can hold links that matter.
    met = met.join(components, "doc_id", "left").select("name", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_ = met.groupBy("name").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y").select("name")
    _link_rest(met.join(open_, "name"), sets, percent, folder).write.parquet(f"{folder}/more-links")
    links = links.union(spark.read.schema("a bigint, b bigint").parquet(f"{folder}/more-links"))
    return connected_components(links).toDF("class", "component")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent``/100.

    Returns ``doc_id``, ``n_shingles`` (distinct sequences of ``words`` words,
    A-Z lower-cased; a shorter text is one shingle) and ``component_id``, the smallest id
    reachable by links. Null, empty and blank texts have no shingles and no
    links. No similar pair is missed, whatever the group's size.
    """
    spark = docs.sparkSession
    with brief_shuffles(spark), working_folder(spark, "ngram-join") as folder:
        classed = _meetings(docs, words, percent, id_col, text_col, folder, fresh_dir(spark, "ngram-profiles"))
        components = _components(spark, percent, folder)
    return classed.join(components, "class", "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id"))

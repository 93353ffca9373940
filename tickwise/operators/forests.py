"""Forests for many years, grown together: each learns from all earlier years.

Features are cut into bins once. Each level of all trees is then one job: tasks
count the labels per node, feature and bin of their rows, and the counts of a
tree meet in a group that picks the best split of each node. Rows stay where
they are; only counts and splits move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BINS = 32
QUANTILES = [(i + 0.5) / 500 for i in range(500)]  # of a year and feature; bins are made of them
ROWS_IN_PART = 2_000_000  # of a task; it holds a byte per feature and row
ROWS_AT_ONCE = 50_000
NARROW = 5  # levels with few nodes
ONES = 2.0 ** 26  # a count of label 1 is kept in the digits above those of label 0
STAY = 255  # no bin is higher, so all rows of a leaf go on to its left child
SUBSETS = {"all": lambda n: n, "sqrt": lambda n: math.ceil(math.sqrt(n))}

# How often a row is drawn into a tree's sample, by 16 random bits: a Poisson number with mean 1.
_DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                         (np.arange(2 ** 16) + 0.5) / 2 ** 16).astype(np.float64)


def _bin_edges(found: list[Row], years: list[int], features: list[str]) -> dict[int, np.ndarray]:
    """Per year, quantiles of each feature over all earlier years, from the finer ones of every single year."""
    edges = {}
    for this in years:
        past = [r for r in found if r["of"] < this]
        weight = np.repeat([float(r["n"]) for r in past], len(QUANTILES))
        edges[this] = []
        for feature in features:
            values = np.concatenate([r[feature] for r in past])
            order = values.argsort(kind="stable")
            rank = weight[order].cumsum()
            edges[this].append(values[order][np.searchsorted(rank, rank[-1] * np.arange(1, BINS) / BINS)])
    return edges


def _binned(edges: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows each year learns from, and those it is tested on, as one byte per feature and label."""
    for batch in batches:
        of, labels, *values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if any(np.isnan(v).any() for v in values):
            raise ValueError("a feature is null or not a number")
        for year, cuts in edges.items():
            for train, chosen in ((True, of < year), (False, of == year)):
                if chosen.any():
                    bins = [np.searchsorted(c, v[chosen]) for c, v in zip(cuts, values)]
                    data = np.array([*bins, labels[chosen]], np.uint8).tobytes()
                    yield pa.RecordBatch.from_pydict({"test_year": pa.array([year], pa.int32()), "train": [train],
                                                      "data": pa.array([data], pa.binary())})


def _blocks(n_features: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(year, id, bytes by feature and row)`` of some ten thousand rows each; the label comes last."""
    packs = (p for b in batches for p in zip(*(b.column(c).to_pylist() for c in ("test_year", "pack", "data"))))
    for year, of_year in groupby(packs, key=lambda p: p[0]):
        held, size, first = [], 0, None
        for _, pack, data in of_year:
            held.append(np.frombuffer(data, np.uint8).reshape(n_features + 1, -1))
            size, first = size + held[-1].shape[1], pack if first is None else first
            if size >= ROWS_AT_ONCE:
                yield year, first, np.concatenate(held, axis=1)
                held, size, first = [], 0, None
        if held:
            yield year, first, np.concatenate(held, axis=1)


def _walk(block: np.ndarray, rows: np.ndarray, levels: list[tuple], tree: int) -> np.ndarray:
    """The node that each of ``rows`` reaches below the given levels of a tree."""
    node = np.zeros(block.shape[1], np.uint8)
    for feature, cut in levels[:NARROW]:  # comparing whole columns is faster here than looking up rows
        right = np.zeros(len(node), bool)
        for i, (f, c) in enumerate(zip(feature[tree].tolist(), cut[tree])):
            if c != STAY:
                right |= (block[f] > c) & (node == i)
        node += node
        node += right
    node, flat = node.take(rows).astype(np.intp), block.reshape(-1)
    for feature, cut in levels[NARROW:]:
        start = feature[tree].astype(np.intp) * block.shape[1]
        right = flat.take(start.take(node) + rows) > cut[tree].take(node)
        node += node
        node += right
    return node


def _subsets(seed: int, year: int, tree: int, level: int, n_features: int, size: int) -> np.ndarray:
    """The features that each node of a level may split by."""
    return np.random.default_rng([seed, year, tree, level]).random((2 ** level, n_features)).argsort(axis=1)[:, :size]


def _count(forests: dict, level: int, trees: int, n_features: int, size: int, bootstrap: bool, seed: int,
           batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labels per node, feature and bin, for each tree of the years at hand."""
    for year, blocks in groupby(_blocks(n_features, batches), key=lambda b: b[0]):
        blocks = [b[1:] for b in blocks]
        for tree in range(trees):
            subsets = _subsets(seed, year, tree, level, n_features, size)
            total = np.zeros((size, 2 ** level * BINS))
            for pack, block in blocks:
                weight = np.where(block[-1], ONES, 1.0)
                if bootstrap:
                    draw = np.random.default_rng([seed, year, tree, pack])
                    weight *= _DRAWS.take(draw.integers(0, 2 ** 16, len(weight), np.uint16))
                rows = np.flatnonzero(weight)
                weight, node = weight.take(rows), _walk(block, rows, forests[year], tree)
                first = node * BINS
                for counts, feature in zip(total, subsets.T):
                    bins = block.reshape(-1).take((feature * block.shape[1]).take(node) + rows)
                    counts += np.bincount(first + bins, weight, len(counts))
            yield pa.RecordBatch.from_pydict({"test_year": pa.array([year], pa.int32()), "tree": pa.array([tree], pa.int32()),
                                              "counts": pa.array([total.tobytes()], pa.binary())})


def _split(level: int, n_features: int, size: int, least: int, seed: int, table: pa.Table) -> pa.Table:
    """The split of each node that lowers Gini impurity most, and the share of label 1 in it and its children."""
    year, tree = table["test_year"][0].as_py(), table["tree"][0].as_py()
    zeros = ones = 0
    for counts in table["counts"]:
        both = np.frombuffer(counts.as_buffer(), np.float64).reshape(size, -1, BINS).swapaxes(0, 1)
        more = np.floor(both / ONES)
        zeros, ones = zeros + both - more * ONES, ones + more
    n, up = (zeros + ones).cumsum(axis=2), ones.cumsum(axis=2)
    all_n, all_up = n[:, :, -1:], up[:, :, -1:]

    def share(part, whole):
        return part / np.maximum(whole, 1)

    left, right, here = share(up, n), share(all_up - up, all_n - n), share(all_up, all_n)
    # The fall of Gini impurity, times half the node's rows.
    gain = n * (left - here) ** 2 + (all_n - n) * (right - here) ** 2
    gain[(n < least) | (all_n - n < least)] = 0
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    at = np.arange(len(best)), best // BINS, best % BINS
    feature = _subsets(seed, year, tree, level, n_features, size)[at[:2]]
    cut = np.where(gain[at] > 1e-9, at[2], STAY)
    shares = np.stack([here[:, 0, 0], left[at], right[at]])
    return pa.table({"test_year": pa.array([year], pa.int32()), "tree": pa.array([tree], pa.int32()),
                     "feature": pa.array([feature.astype(np.uint8).tobytes()], pa.binary()),
                     "cut": pa.array([cut.astype(np.uint8).tobytes()], pa.binary()),
                     "shares": pa.array([shares.tobytes()], pa.binary())})


def _leaves(cuts: list[np.ndarray], shares: list[np.ndarray]) -> np.ndarray:
    """Share of label 1 per tree and lowest node; sibling leaves that predict the same label count as one."""
    leaf = [np.ones(shares[-1].shape, bool)]
    for cut, below in zip(reversed(cuts), reversed(shares[1:])):
        up, ends = below > 0.5, leaf[0]
        leaf.insert(0, (cut == STAY) | (ends[:, ::2] & ends[:, 1::2] & (up[:, ::2] == up[:, 1::2])))
    value, done = shares[0], leaf[0]
    for below, ends in zip(shares[1:], leaf[1:]):
        done = done.repeat(2, axis=1)
        value, done = np.where(done, value.repeat(2, axis=1), below), done | ends
    return value


def _test(forests: dict, leaves: dict, n_features: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows of each year its forest predicts rightly; label 0 on a tie."""
    for year, _, block in _blocks(n_features, batches):
        rows, votes = np.arange(block.shape[1]), 0
        for tree, leaf in enumerate(leaves[year]):
            votes = votes + leaf.take(_walk(block, rows, forests[year], tree))
        right = int(((votes > len(leaves[year]) / 2) == block[-1]).sum())
        yield pa.RecordBatch.from_pydict({"test_year": pa.array([year], pa.int32()), "hits": [right]})


def right_predictions(rows: DataFrame, years: list[int], features: list[str], year: str, label: str, *, numTrees: int,
                      maxDepth: int, minInstancesPerNode: int, featureSubsetStrategy: str, impurity: str,
                      bootstrap: bool, seed: int) -> dict[int, int]:
    """Per year of ``years``, how many of its rows a forest predicts rightly that learnt from all earlier rows.

    Labels are 0 and 1. The settings mean what they mean for MLlib's random forest.
    """
    if impurity != "gini":
        raise ValueError("only Gini impurity is supported")
    if not years:
        return {}
    k, size = len(features), SUBSETS[featureSubsetStrategy](len(features))
    data = rows.select(F.col(year).cast("int").alias("of"), F.col(label).cast("int"), *[F.col(c).cast("double") for c in features])
    found = data.groupBy("of").agg(F.count(F.lit(1)).alias("n"),
                                   *[F.percentile_approx(c, QUANTILES, 2000).alias(c) for c in features]).collect()
    edges = _bin_edges(found, years, features)
    packs = data.mapInArrow(partial(_binned, edges), "test_year int, train boolean, data binary") \
        .withColumn("pack", F.monotonically_increasing_id())
    n_rows = sum(r["n"] * sum(y >= r["of"] for y in years) for r in found)
    parts = max(4 * rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_IN_PART))
    packs = packs.repartitionByRange(parts, "test_year", "pack").sortWithinPartitions("test_year", "pack").persist()
    forests, shares = {y: [] for y in years}, {y: [] for y in years}
    try:
        for level in range(maxDepth):
            counts = packs.filter("train").mapInArrow(
                partial(_count, forests, level, numTrees, k, size, bootstrap, seed), "test_year int, tree int, counts binary")
            splits = counts.groupBy("test_year", "tree").applyInArrow(
                lambda table: _split(level, k, size, minInstancesPerNode, seed, table),
                "test_year int, tree int, feature binary, cut binary, shares binary").collect()
            for y, trees in groupby(sorted(splits, key=lambda r: (r["test_year"], r["tree"])), key=lambda r: r["test_year"]):
                trees = list(trees)
                feature, cut = (np.array([np.frombuffer(r[c], np.uint8) for r in trees]) for c in ("feature", "cut"))
                here, left, right = np.array([np.frombuffer(r["shares"]).reshape(3, -1) for r in trees]).swapaxes(0, 1)
                if level:  # what hangs below a leaf is no node
                    above = forests[y][-1][1] == STAY
                    cut = np.where(above.repeat(2, axis=1), STAY, cut).astype(np.uint8)
                else:
                    shares[y].append(here)
                forests[y].append((feature, cut))
                shares[y].append(np.stack([left, right], axis=2).reshape(numTrees, -1))
        leaves = {y: _leaves([cut for _, cut in forests[y]], shares[y]) for y in years}
        hits = packs.filter("not train").mapInArrow(partial(_test, forests, leaves, k), "test_year int, hits long")
        return {r["test_year"]: r["n"] for r in hits.groupBy("test_year").agg(F.sum("hits").alias("n")).collect()}
    finally:
        packs.unpersist()

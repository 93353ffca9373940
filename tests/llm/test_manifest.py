"""Merkle manifests against a plain one built in memory. All rows are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tickwise.llm import manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain(nodes):
    """The root of ``nodes``, and for each the digests (left, right) beside it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            path.append(("".join(nodes[at // 2 * 2:at]), "".join(nodes[at + 1:at // 2 * 2 + 2])))
        nodes, places = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [at // 2 for at in places]
    return nodes[0], paths


def proven(rows):
    return manifest.prove(rows.withColumn("leaf", manifest.digest("id", "kind", "text")), "leaf", "kind", "id")


def test_paths_and_roots_equal_a_plain_tree(spark):
    # One large group, one of exactly a block, small ones, a null and an empty group, a long text.
    sizes = {"é": 70_000, "b": 256, "a": 257, None: 3, "": 1, "Z": 2}
    rows = [(i, kind, None if i % 5 == 0 else "é" * (i % 7), "clash") for kind, n in sizes.items() for i in range(n)]
    rows.append((70_000, "é", "long " * 300_000, "clash"))
    table = spark.createDataFrame(rows, "id long, kind string, text string, root string").repartition(7)
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    kinds = sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))
    groups = {k: plain([sha(*map(written, r[:3])) for r in rows if r[1] == k]) for k in kinds}
    root, above = plain([groups[k][0] for k in kinds])
    found = proven(table).select("id", "kind", "subroot", "root", manifest.fold("leaf").alias("folded"), manifest.path_digest().alias("proof"))
    found = {(r["kind"], r["id"]): tuple(r[2:]) for r in found.collect()}
    assert len(found) == len(rows)
    for kind, top in zip(kinds, above):
        subroot, paths = groups[kind]
        for i, path in enumerate(paths):
            assert found[kind, i] == (subroot, root, root, sha(*(text for beside in path + top for text in beside)))


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    table = spark.createDataFrame([(i, "a", str(i)) for i in range(300)], "id long, kind string, text string")
    changed = manifest.fold(manifest.digest("id", "kind", F.concat("text", F.lit("!"))))
    assert proven(table).where(changed == F.col("root")).count() == 0
    assert proven(table).where(manifest.fold("leaf") == F.col("root")).count() == 300


def test_repeated_rows_null_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a", "x"), (1, "a", "y"), (1, "a", "y"), (1, "a", None)], "id long, kind string, text string")
    found = proven(table).select(manifest.fold("leaf") == F.col("root")).collect()
    assert [r[0] for r in found] == [True] * 4
    assert proven(table.where(F.lit(False))).count() == 0

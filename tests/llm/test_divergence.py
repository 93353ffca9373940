"""The audit of sources against a plain computation. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickwise.llm import divergence


def plain(rows, least, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang, in_docs in docs.items():
        kept = [t for t, n in in_docs.items() if n >= least]
        own = {s: {t: n[t] for t in kept} for (l, s), n in uses.items() if l == lang}
        share = lambda n: {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}
        shares, usual = {s: share(n) for s, n in own.items()}, share({t: sum(n[t] for n in own.values()) for t in kept})
        apart = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s)
            terms = sorted((-apart(p[t], usual[t]), t.encode()) for t in kept if own[s][t] and p[t] > usual[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                found |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    words = ["the", "The", "É", "é", "straße", "x1y", "漢字", *("".join(draw.choices("abcde", k=3)) for _ in range(300))]
    made = [(draw.choice(["en", "de", None]), draw.choice(["hot", "hot", "web", "Web", None, "b"]),
             " ".join(words[min(int(draw.expovariate(0.02)), len(words) - 1)] for _ in range(draw.randint(0, 60)))) for _ in range(900)]
    # A language without words that count, one with a single source, repeated rows and a long text.
    return made + made[:50] + [("fr", "a", "seul"), ("fr", "b", None), ("es", "a", "uno uno"), ("en", "b", "long,Text " * 600_000)]


@pytest.mark.parametrize("least,top,block", [(3, 200, 50_000), (1, 5, 60)])
def test_ranks_equal_a_plain_computation(spark, rows, least, top, block):
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit(1), "n": F.lit("clash")})
    found = [tuple(r) for r in divergence.audit_sources(docs.repartition(5), least, top, block=block).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, least, top)


def test_words_with_few_better_ones_are_kept():
    draw = random.Random(10)
    rows = [(f"{i:05}", draw.randint(1, 40), draw.randint(40, 90)) for i in range(5000)]
    draw.shuffle(rows)
    better = {t: sum(o[1] >= n and o[2] <= usual and o[0] < t for o in rows) for t, n, usual in rows}
    table = pa.table(dict(zip(("term", "n", "usual"), map(list, zip(*rows)))))
    assert set(divergence._undominated(table, 20)["term"].to_pylist()) == {t for t, n in better.items() if n < 20}


def test_an_empty_table_has_no_sources(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0

"""Ids and offsets of a rank file against another library, and decoding. All texts are made up."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tickwise.llm import rank_bpe

# How files of this kind divide a text (a published format).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    signs = [*"ab c  \n\t'sdre.,!12é漢\U0001f600\x1c\x85 　​", "the", "<|endoftext|>", " ", " ", "ing"]
    made = ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(3000)]
    return [None, "", " ", "\n", "a", "x" * 5000, "漢字" * 3000, "word " * 200_000, "one  two \n\n three ", *made]


def test_ids_and_offsets_equal_the_other_library(spark, texts, file):
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash")).repartition(4)
    encoded = rank_bpe.encode_texts(docs, file)
    for r in rank_bpe.decode_ids(encoded, file).collect():
        text = texts[r["doc_id"]] or ""
        ids, starts = library.decode_with_offsets(library.encode_ordinary(text)), r["starts"]
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
        assert ids == (text, starts)


def test_ids_cut_within_a_character_keep_its_bytes(spark, file):
    ids = rank_bpe.encode_texts(spark.createDataFrame([(1, "\U0001f9ff")], "doc_id long, text string"), file).first()["ids"]
    assert len(ids) > 1
    parts = spark.createDataFrame([(0, ids[:1]), (1, ids[1:]), (2, None), (3, [])], "part int, ids array<int>")
    found = [r["decoded"] for r in rank_bpe.decode_ids(parts, file).orderBy("part").collect()]
    assert bytes(found[0] + found[1]).decode() == "\U0001f9ff" and found[2] is None and bytes(found[3]) == b""


def test_an_empty_table_and_a_broken_file(spark, file, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert rank_bpe.decode_ids(rank_bpe.encode_texts(none, file), file).count() == 0
    broken = tmp_path / "broken.tiktoken"
    broken.write_bytes(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        rank_bpe.load_ranks(str(broken))

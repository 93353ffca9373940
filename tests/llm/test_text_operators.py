"""Text operators against the libraries, brute force and exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import byte_bpe, chat, ngram_join, packing, quality, secrets, sentence_pieces, substring_dedup

ODD = [None, "", " ", "a", "the the the", "  two  spaces \n\n and breaks \t", "x" * 3000, "café 漢字 \U0001f600 naïve",
       "before<|endoftext|>after", "don't we'll 123,456.78 $$$ !!", "word " * 2500, "\n", " non breaking "]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies and shared passages, and odd texts."""
    draw = random.Random(5)
    words = ["the", "of", "and", "Stone", "river,", "light.", *("".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(300))]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(120)]
    passage = " ".join(draw.choices(words, k=40))
    made += made[:10] + [f"{t} {passage} {t[::-1]}" for t in made[10:30]]
    made += [" ".join(w if draw.random() > 0.01 else "new" for w in made[40].split()) for _ in range(30)]
    return dict(enumerate(ODD + made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", i, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, words int, chunk string").repartition(3).cache()


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for r in byte_bpe.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect():
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512)


def test_piece_ids_equal_the_library_and_decode(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = sentence_pieces.encode_texts(docs, tokenizer("piece_bpe_32k.model"))
    for r in found.collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]] or "") and r["restored"]
    back = {r["doc_id"]: r["text"] for r in sentence_pieces.decode_ids(found, tokenizer("piece_bpe_32k.model")).collect()}
    assert back == {i: t or "" for i, t in texts.items()}


def test_repeated_windows_are_removed_but_for_the_first(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        expected[i] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    assert {r[0]: r[1:] for r in substring_dedup.repeat_digests(docs).collect()} == expected
    left = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeats(docs).collect()}
    for i, (n, removed, digest) in expected.items():
        if n and n == removed:
            assert i not in left
        else:
            assert left[i] == texts[i] if not removed else hashlib.sha256(b" ".join(left[i].encode().split())).hexdigest() == digest


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(docs, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().encode().split()
        sets[i] = {tuple(own[a:a + words]) for a in range(max(1, len(own) - words + 1))} if own else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = {k: x if v == y else v for k, v in root.items()}
    found = ngram_join.similar_documents(docs, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}


def test_secrets_are_found_and_blanked(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # an invented token with a right checksum
    good, bad = f"ghp_{body}{secrets.checksum(body)}", f"ghp_{body}000000"
    rows = [(1, 'Password: "hunter22" end'), (2, "token=abc secret = longenough"), (3, "AKIA" + "Q" * 16 + " AKIASHORT"),
            (4, "é " + "0f" * 12), (5, None), (6, f"{good} {bad}"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.scan_secrets(docs).collect()}
    assert found == {1: [("assign", 0, 19)], 2: [("assign", 10, 29)], 3: [("access", 0, 20)], 4: [("hex", 2, 26)],
                     5: [], 6: [("checked", 0, 40)], 7: []}
    assert {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()} == {
        1: "[secret]\" end", 2: "token=abc [secret]", 3: "[secret] AKIASHORT", 4: "é [secret]", 5: None,
        6: f"[secret] {bad}", 7: ""}


def test_sequences_hold_every_token_once(docs, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows, sequences = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=256, many=40).collect(), defaultdict(list)
    pieces = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = 0
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own, at = sorted(pieces[i], key=lambda r: r["piece"]), 0
        for r in own:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids) and (len(own) == 1 or len(ids) > 256)
        total += at
    assert len(sequences) <= 1.05 * total / 256 + 1


def test_events_fold_into_messages_that_read_back(spark):
    tricky = r"\### assistant: </turn> \\ ok"
    log = [(1, 0, 0, "message", "user", tricky), (1, 1, 1, "delta", "assistant", "Hel"), (1, 1, 2, "delta", None, "lo"),
           (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "Good "), (1, 1, 5, "delta", None, "day"),
           (1, 0, 6, "edit", None, tricky + "!"), (2, 0, 0, "message", None, None)]
    events = spark.createDataFrame(log, "conv_id long, message long, sequence long, kind string, role string, text string")
    rows = sorted(chat.format_chats(events).collect(), key=lambda r: (r["conv_id"], r["position"]))
    turns = [t for r in rows for t in chat.read_turns(r["rendered"])]
    assert turns == [("user", tricky + "!"), ("assistant", "Good day"), ("", "")]
    assert [r["rendered"][r["loss_start"]:r["loss_end"]] for r in rows if r["loss_start"]] == ["Good day"]


def test_turns_without_a_conversation_id_get_a_digest(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(None, 0, "user", "Hi"), (None, 1, "assistant", "Good day"), (4, 0, "user", "Bye")],
                                  "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r["n_turns"] for r in chat.chat_digests(chat.table_events(turns)).collect()}
    assert found == {None: 2, 4: 1}


def test_quality_keeps_trusted_prose_and_rejects_noise(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choices(["the", "river", "runs", "under", "old", "stone", "bridges", "and", "sings."], k=80))
    noise = lambda: "".join(draw.choices("#$%&*XQZ0", k=300))
    rows = [(i, prose() if i < 200 else noise(), "en" if i % 3 else None, i) for i in range(240)] + [(900, None, "en", 0), (901, "", "fr", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] + [(200, 0, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.accepted(docs, labels).collect()}
    assert len(kept & set(range(200))) >= 190 and not kept & set(range(200, 902))


def test_short_trusted_texts_do_not_let_long_junk_pass(spark):
    draw = random.Random(3)
    words = ["the", "river", "runs", "under", "old", "stone", "bridges", "and", "sings", "quietly", "again"]
    prose = [" ".join(draw.choices(words, k=draw.choice([1, 2, 100, 200]))) for _ in range(600)]
    junk = [" ".join([word] * 300) for word in ("the", "and", "old", "bridges", "quietly")]  # made up for the test
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.accepted(docs, labels).collect()}
    assert len(kept & set(range(400, 600))) >= 190 and not kept & set(range(600, 605))


def test_letters_of_every_script_are_told_apart(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("αβγδεζηθι", k=draw.randint(2, 8))) for _ in range(12)]
    prose = [" ".join(draw.choices(words, k=100)) for _ in range(300)]
    junk = ["".join(c if c == " " else chr(ord(c) + 6) for c in t) for t in prose[:20]]  # made up: other letters of the script
    docs = spark.createDataFrame([(i, t, "el") for i, t in enumerate(prose + junk)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.accepted(docs, labels).collect()}
    assert len(kept & set(range(200, 300))) >= 90 and not kept & set(range(300, 320))


def test_empty_tables_give_empty_results(spark, docs):
    none, file = docs.where(F.lit(False)), tokenizer("byte_bpe_50k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for found in (byte_bpe.count_tokens(none, file), packing.pack_documents(none, file), secrets.scan_secrets(none),
                  substring_dedup.remove_repeats(none), ngram_join.similar_documents(none), quality.accepted(none, labels)):
        assert found.count() == 0


def test_documents_of_overlapping_groups_are_compared_by_pairs(spark, tmp_path):
    """Made-up sets in a chain of groups: only pairs that share a group are made, each once."""
    sets = [np.unique(np.random.default_rng(i // 2).integers(0, 1 << 63, 200, "u8")) for i in range(40)]
    packed = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "doc_id long, elements binary")
    groups = spark.createDataFrame([(g, i, i) for g in range(39) for i in (g, g + 1)] + [(100 + g, i, i) for g in range(39) for i in (g, g + 1)],
                                   "name long, doc_id long, component long")
    for at_once in (10, 1000):
        folder = str(tmp_path / str(at_once))
        found = ngram_join._link_rest(groups, packed, 85, folder, at_once).collect()
        assert sorted(tuple(sorted(r)) for r in found) == [(i, i + 1) for i in range(0, 40, 2)]
        assert spark.read.parquet(f"{folder}/near").count() == 20


def test_copies_that_differ_too_much_are_not_compared_with_each_other(spark, tmp_path):
    """Made-up copies of one set, each with 40 of 200 elements replaced: all in one group, none similar to another."""
    draw = np.random.default_rng(7)
    origin = draw.integers(0, 1 << 63, 200, "u8")
    sets = [origin, *(np.r_[draw.permutation(origin)[40:], draw.integers(0, 1 << 63, 40, "u8")] for _ in range(60))]
    packed = spark.createDataFrame([(i, bytearray(np.sort(s).tobytes())) for i, s in enumerate(sets)], "doc_id long, elements binary")
    group = spark.createDataFrame([(1, i, i) for i in range(len(sets))], "name long, doc_id long, component long")
    assert ngram_join._link_rest(group, packed, 85, str(tmp_path)).count() == 0
    groups = spark.read.parquet(f"{tmp_path}/groups")
    assert sum(r["count"] ** 2 for r in groups.groupBy(groups.columns[0]).count().collect()) <= 10 * len(sets)


def test_rarest_elements_equal_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    domain = rng.integers(-2**63, 2**63 - 1, 300)
    sets = {doc: np.unique(rng.choice(domain[:rng.integers(40, 300)], 30)) for doc in range(60)}
    rows = spark.createDataFrame([(doc, own.tobytes()) for doc, own in sets.items()], "doc_id bigint, elements binary")
    chosen = {doc: doc // 2 for doc in sets if doc % 3}
    docs = spark.createDataFrame(list(chosen.items()), "doc_id bigint, component bigint")
    found = ngram_join._rarest(docs, rows, 80, str(tmp_path), at_once=200).collect()
    often = Counter(e for doc in chosen for e in sets[doc].tolist())
    expected = []
    for doc, component in chosen.items():
        ranked = sorted((often[e], e) for e in sets[doc].tolist())
        expected += [(doc, component, len(ranked), at, *ranked[at]) for at in range(len(ranked) * 20 // 100 + 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_texts_move_to_their_blocks_compressed():
    texts = [f"{i} plain words that come again and again in every text of this block" * 20 for i in range(400)]
    batch = pa.RecordBatch.from_pydict({"_block": pa.array([i % 3 for i in range(400)], pa.int32()), "text": texts})
    packs = pa.Table.from_batches(list(quality._pack(iter([batch, batch.slice(0, 0)]))))
    assert packs["_block"].to_pylist() == [0, 1, 2]
    assert sum(map(len, packs["rows"].to_pylist())) < sum(map(len, texts)) / 4
    for block in range(3):
        assert quality._unpack(packs.slice(block, 1))["text"].to_pylist() == texts[block::3]

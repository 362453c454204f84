"""Classifiers, mixing, packing and files on small rows, all made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import time
from collections import Counter
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hotelpulse.llm import id_files, language, mixing, packing, tokens, toxicity, warc
from hotelpulse.llm.boosting import isotonic
from hotelpulse.llm.id_coder import decode_blocks, encode_blocks
from hotelpulse.llm.tokens import encoder, slices, tokenizer_path
from hotelpulse.llm.words import WordTable

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"
PIECES = ["a", "É", "'s", " ", "  ", "\n", "\t", " \n", " ", "́", "ab.", "12", ",", "!?", "\x1f", "<|endoftext|>", "日本", "Σ", "İ", "\0"]


@cache
def plain_tokenizer(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_ids(name, text):
    return plain_tokenizer(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD, BYTE])
def test_remembered_words_give_the_tokenizers_ids(name):
    from tokenizers import Tokenizer

    rng, plain = random.Random(0), Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(3000)]
    for text, expected in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder(tokenizer_path(name)).encode(text), "<u4").tolist() == expected.ids
        cut = b"".join(encoder(tokenizer_path(name)).encode(s) for s in slices(text, 5))
        assert np.frombuffer(cut, "<u4").tolist() == expected.ids


@pytest.mark.parametrize("name", [WORD, BYTE])
@pytest.mark.parametrize("chars", [7, 100, 1 << 23])
def test_texts_taken_together_give_the_tokenizers_ids(name, chars, monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_CHARS", chars)
    monkeypatch.setattr(tokens.slices, "__defaults__", (chars,))
    rng = random.Random(1)
    texts = ["".join(rng.choices([*PIECES, "it", "é.", "\nNo", "B,"], k=rng.randint(0, 30))) for _ in range(2000)]
    found = list(encoder(tokenizer_path(name)).encode_all(texts))
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [reference_ids(name, t) for t in texts]


def test_texts_taken_together_have_each_word_encoded_once(monkeypatch):
    asked, missing = [], tokens.Words.__missing__
    monkeypatch.setattr(tokens.Words, "__missing__", lambda words, word: asked.append(word) or missing(words, word))
    words = encoder(tokenizer_path(BYTE))
    words.words.clear()
    texts = ["red apples, red pears.\nRed plums", "green pears, red apples."] * 20
    assert len(list(words.encode_all(texts))) == 40
    assert sorted(asked) == sorted({"red", " red", " apples", ",", " pears", ".", "\n", "Red", " plums", "green"})


def test_only_words_that_come_again_are_kept():
    words = encoder(tokenizer_path(BYTE)).words
    words.clear()
    words.seen = bytearray(len(words.seen))
    first = words[" zebras"]
    assert " zebras" not in words
    assert words[" zebras"] == first and " zebras" in words


def test_word_tables_take_the_room_of_tokenizers():
    encoder(tokenizer_path(BYTE)).encode("some words")
    WordTable(lambda word: [len(word)], 1)
    assert encoder.cache_info().currsize == 0


@pytest.mark.parametrize("name", [WORD, BYTE])
def test_long_lists_of_lines_give_the_tokenizers_ids(name):
    lines = "\n".join(f"word{i}" if i % 3 else str(i) for i in range(5000))
    for text in (lines, f"two  spaces {lines}", lines.replace("\n", " \n", 9), lines.replace("\n", ",\n- ")):
        words = encoder(tokenizer_path(name))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == reference_ids(name, text)
        assert max(map(len, words.words)) < 1000


@given(st.lists(st.lists(st.one_of(st.integers(0, 65535), st.integers(0, 3)), max_size=60), max_size=5))
@settings(max_examples=40, deadline=None)
def test_id_blocks_come_back_exactly(blocks):
    assert [b.tolist() for b in decode_blocks(encode_blocks([np.array(b, np.int64) for b in blocks]))] == blocks


def test_frequent_ids_take_few_bits_wherever_they_are():
    rng = np.random.default_rng(0)
    block = rng.choice(rng.integers(30_000, 60_000, 16), 4096)  # in random order, so 4 bits an id are the least
    assert len(encode_blocks([block])[0]) < 4096 * 6 / 8


def test_blocks_with_more_ids_than_ranks_come_back():
    block = np.random.default_rng(0).permutation(np.tile(np.arange(5000), 2))
    assert decode_blocks(encode_blocks([block, block[:7]]))[0].tolist() == block.tolist()


def test_blocks_learn_from_each_other():
    text = np.random.default_rng(0).integers(0, 60_000, 300)
    alone, together = encode_blocks([text])[0], encode_blocks([np.roll(text, 5 * i) for i in range(40)])
    assert sum(map(len, together)) < 40 * len(alone) / 3


def test_many_blocks_of_mixed_lengths_come_back():
    rng = np.random.default_rng(1)
    blocks = [np.minimum(rng.zipf(1.3, n), 65535) for n in rng.integers(0, 90, 5000)]
    assert all(np.array_equal(a, b) for a, b in zip(decode_blocks(encode_blocks(blocks)), blocks, strict=True))


def test_a_damaged_id_block_is_noticed():
    coded = bytearray(encode_blocks([np.arange(500)])[0])
    coded[40] ^= 1
    with pytest.raises(ValueError):
        decode_blocks([bytes(coded)])


def test_id_files_hold_every_document(spark, scratch, monkeypatch):
    texts = {3: "one two. Three", 1: None, 7: "", 2: "! ! !" * 50, None: "no id"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = id_files.stored_ids(docs, f"{scratch}/ids", tokenizer_path(BYTE)).collect()
    start = 0
    for row in sorted(found, key=lambda r: r["start"]):
        ids = np.array([*reference_ids(BYTE, texts[row["doc_id"]] or ""), 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["start"])] == [None, 1, 2, 3, 7]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**6), max_size=20))
@settings(max_examples=60, deadline=None)
def test_plans_use_every_piece_once(counts):
    used, sequences = Counter(), 0
    for lengths, times in packing.plan_sequences(counts, 64):
        assert sum(lengths) <= 64 and times > 0
        sequences += times
        for length in lengths:
            used[length] += times
    assert used == Counter(counts)
    assert sequences <= 2 * sum(n * k for n, k in counts.items()) / 64 + 1


def test_exact_complements_fill_sequences():
    assert sum(n for _, n in packing.plan_sequences({40: 5, 24: 5, 30: 3, 20: 3, 14: 3, 64: 1}, 64)) == 9


def test_every_available_triple_fills_a_gap():
    left = np.bincount([4, 2, 3, 3], minlength=13)
    assert packing.exact_fill(10, left) == (4, 3, 3) and left.sum() == 4
    assert packing.exact_fill(12, left) is None


def test_packed_pieces_are_whole_and_gapless(spark):
    texts = {1: "one two three " * 40, 2: None, 3: "", 4: "a b", 5: "x " * 500, None: "no id"}
    docs = spark.createDataFrame([*texts.items(), (4, "a b")], "doc_id bigint, text string")
    rows = packing.packed_documents(docs, tokenizer_path(WORD), capacity=32).collect()
    for doc_id, text in texts.items():
        ids = np.array([*reference_ids(WORD, text or ""), 0], "<u4")
        own = sorted((r["start"], r["piece"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc_id)
        parts = [(i, i // 32, len(ids[i:i + 32]), crc32(ids[i:i + 32].tobytes())) for i in range(0, len(ids), 32)]
        assert own == sorted(parts * (2 if doc_id == 4 else 1))
    ends = Counter()
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 32


def test_training_sequences_hold_the_packed_ids(spark):
    docs = spark.createDataFrame([(1, "one two three " * 30), (2, "a b")], "doc_id bigint, text string")
    pieces = packing.token_pieces(docs, tokenizer_path(WORD), 32).cache()
    rows = packing.training_sequences(pieces, packing.pack(pieces.drop("ids"), 32)).collect()
    everything = Counter(i for r in rows for i in np.frombuffer(r["ids"], "<u4").tolist())
    assert everything == Counter([*reference_ids(WORD, "one two three " * 30), 0, *reference_ids(WORD, "a b"), 0])


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
                                    F.when(F.col("id") < 5000, "big").when(F.col("id") < 5900, "small").alias("source"), F.lit(1).alias("row"))
    mixed = mixing.mix_sources(docs, {"big": 0.5, "small": 0.5}, epochs=2)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == [*docs.columns, "copy"]
    assert set(counts) == {"big", "small"} and all(abs(n / 6000 - 1) < 0.06 for n in counts.values())
    again = mixing.mix_sources(docs, {"big": 0.5, "small": 0.5}, epochs=2)
    assert again.exceptAll(mixed).isEmpty()


def test_poisson_steps_rise_to_one():
    for rate in (0.0, 0.3, 4.0, 900.0, 1e6):
        least, steps = mixing.poisson_steps(rate)
        assert steps[-1] == pytest.approx(1) and abs(least + (1 - steps).sum() - rate) < 1e-6 * (rate + 1)


def test_copies_equal_a_plain_count_and_high_rates_are_kept(spark):
    rows = [(i, f"word {i}", "many") for i in range(300)] + [(900, "x" * 40, "tiny"), (901, None, "tiny"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"many": 0.5, "tiny": 0.5}, epochs=60)
    counts = {r["doc_id"]: (r["n"], r["copies"], r["least"], r["most"]) for r in mixed.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.count_distinct("copy").alias("copies"), F.min("copy").alias("least"), F.max("copy").alias("most")).collect()}
    assert all(n == copies == most and least == 1 for n, copies, least, most in counts.values())
    rates = {r["source"]: r["rate"] for r in mixing.repetition_rates(docs, {"many": 0.5, "tiny": 0.5}, 60, 1).collect()}
    assert rates["tiny"] > mixing.COPIES_IN_A_TASK  # so several tasks copy one document
    points = docs.select("doc_id", "source", (F.pmod(F.xxhash64(F.lit(0), "doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("point"))
    for doc_id, source, point in points.filter("source is not null").collect():
        total, k, log = 0.0, -1, -rates[source]
        while total <= point:
            k += 1
            log += math.log(rates[source] / k) if k else 0
            total += math.exp(log)
        assert abs(counts.get(doc_id, (0,))[0] - k) <= (source == "tiny")  # rounding may move a count among thousands


def test_mixing_no_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string, copy int")).count() == 0


def test_captures_of_archives_that_others_wrote(spark):
    def record(name, kind, *concurrent):
        return (name, kind, None, list(concurrent), None, None, bytearray(name.encode()), len(name), None)

    rows = [record("r1", "response", "q1"), record("q1", "request"), record("m1", "metadata", "q1"), record("m2", "metadata", "r1"), record("m2", "metadata", "r1"),
            record("r2", "response"), record("q2", "request", "r2", "m3"), record("m3", "metadata"), record("m4", "metadata", "q2"),
            record("r3", "revisit"), record("info", "warcinfo"), record("stray", "metadata", "gone")]
    found = warc.captures(spark.createDataFrame(rows, warc.RECORD_SCHEMA)).collect()
    held = sorted((r["response"]["record_id"], [q["record_id"] for q in r["requests"]], [m["fields"] for m in r["metadata"]]) for r in found)
    assert held == [("r1", ["q1"], ["m1", "m2"]), ("r2", ["q2"], ["m3", "m4"]), ("r3", [], [])]


def test_archives_give_back_every_page(spark, scratch):
    pages = {5: "<p>same</p>", 3: "<p>same</p>", 9: "line\r\n\r\nWARC/1.1\r\n\r\n", 1: None, 2: "", 7: "é\0日本"}
    rows = [(i, None if i == 9 else f"http://x.example/ {i}\n", h) for i, h in pages.items()]
    table = spark.createDataFrame([*rows, rows[0]], "page_id bigint, url string, html string")
    found = {r["page_id"]: r for r in warc.archived_pages(table, f"{scratch}/warc").collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        first = min(j for j, h in pages.items() if (h or "") == (html or ""))
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("response", None) if first == i else ("revisit", first))
    capture = warc.captures(warc.read_warc(spark, f"{scratch}/warc")).filter("metadata[0].fields like 'page-id: 9%'").first()
    assert bytes(capture["response"]["payload"]).decode() == pages[9] and capture["requests"][0]["http_head"].startswith("GET /")


def test_archives_keep_a_record_for_every_row(spark, scratch):
    rows = [(1, "http://x.example/", "a"), (1, "http://x.example/", "a"), (1, "http://y.example/", "a"), (2, None, "b"),
            (None, "http://x.example/", None), (None, "http://x.example/", ""), (None, None, "a"), (None, None, "a")]
    found = warc.archived_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{scratch}/warc").collect()
    assert Counter((r["page_id"], r["payload_bytes"]) for r in found) == Counter((i, len(h or "")) for i, _, h in rows)
    assert Counter((r["record_type"], r["refers_to"]) for r in found) == {("response", None): 3, ("revisit", 1): 4, ("revisit", None): 1}
    archived = warc.read_warc(spark, f"{scratch}/warc")
    assert archived.count() == archived.select("record_id").distinct().count() == 3 * len(rows)


def invented_documents(spark, n, seed=0):
    """Nonsense texts in two invented languages, one in five with a made-up insult."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang, letters = rng.choice([("aa", "bdgo"), ("bb", "ktie")])
        words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(60)]
        toxic = rng.random() < 0.2
        if toxic:
            words[rng.randrange(60)] = "zwumpf" + rng.choice(["", "en", "ig"])
        rows.append((i, " ".join(words), lang, int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")


def test_held_out_toxicity(spark):
    rows = invented_documents(spark, 600).cache()
    scores = toxicity.toxicity_scores(rows.drop("toxic"), rows.select("doc_id", "toxic")).join(rows.select("doc_id", "toxic"), "doc_id")
    unseen = scores.filter("held_out")
    assert unseen.count() > 80 and unseen.filter("predicted = toxic").count() >= 0.95 * unseen.count()
    clean = toxicity.without_toxic(rows, rows.select("doc_id", "toxic"))
    assert clean.columns == rows.columns and clean.filter("toxic = 0").count() >= 0.98 * rows.filter("toxic = 0").count()


def test_insults_inside_unspaced_text_count():
    features = toxicity.Features({"zwump": 4.0, "悪人": 3.0})
    clean = features.of("今日は天気がいいです" * 30)
    for text in ("今日は天気がいいです" * 15 + "悪人" + "今日は天気がいいです" * 15, "abcdefghij" * 9 + "zwumpf" + "abcdefghij" * 9, "so/zwumpfig", "über-zwumpf"):
        assert features.of(text)[2] >= 3 > clean[2] == 0
    # wherever it stands, also across the ends of the parts
    assert all(features.of("天" * i + "悪人" + "気" * 200)[2] == 3 for i in range(0, 140))
    train = {e for u in toxicity.units("天" * 63 + "悪人" + "気" * 200) for e in toxicity.inner_entries(u)}
    assert "悪人" in train


def test_runs_of_signs_and_long_words_stay_cheap():
    features, start = toxicity.Features({"a": 1.0}), time.process_time()
    for text in ("a" + "-" * 1_000_000 + "b", "-" * 1_000_000, "a-" * 500_000):
        assert np.isfinite(features.of(text)).all()
    assert time.process_time() - start < 3
    table = WordTable(lambda word: [len(word)], 1)
    assert [float(r[0]) for rows in table.of("x" * 5000 + " y " + "x" * 5000) for r in rows] == [5000, 1, 5000]
    assert list(table) == ["y"]


def test_scores_equal_a_plain_calculation(spark):
    """One document at a time, one tree at a time."""
    rows = invented_documents(spark, 300).cache()
    model = toxicity.train_toxicity(rows, rows.select("doc_id", "toxic"))

    def plain_score(text):
        x, total = toxicity.Features(model.lexicon).of(text), model.trees.base
        for feature, limit, value in model.trees.fitted:
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(x[feature[node]] > limit[node])
            total += value[node - len(feature)]
        return np.interp(total, *model.curve)

    for r in rows.select("text", model.score(F.col("text")).alias("score")).collect():
        assert r["score"] == pytest.approx(plain_score(r["text"]))


def test_toxicity_without_labels_or_rows(spark):
    rows = invented_documents(spark, 5)
    labels = rows.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert {r["score"] for r in toxicity.toxicity_scores(rows, labels).collect()} == {0.0}
    assert toxicity.toxicity_scores(rows.limit(0), labels).count() == 0


def test_isotonic_curve_rises():
    x, p = isotonic(np.array([1.0, 2, 3, 4, 5]), np.array([0.0, 1, 0, 1, 1]))
    assert (np.diff(p) > 0).all() and np.interp(2.5, x, p) == 0.5


def test_held_out_languages(spark):
    rows = invented_documents(spark, 400).union(spark.createDataFrame(
        [(1000, None, "aa", 0), (1001, "12 34", "bb", 0), (1002, "", None, 0)], "doc_id bigint, text string, lang string, toxic int"))
    found = language.predicted_languages(rows).join(rows.select("doc_id", "lang"), "doc_id").cache()
    unseen = found.filter("held_out and doc_id < 1000")
    assert unseen.count() > 60 and unseen.filter("lang_pred = lang").count() >= 0.97 * unseen.count()
    assert {r["lang_pred"] for r in found.filter("doc_id >= 1000").collect()} == {"und"}
    assert language.predicted_languages(rows.limit(0)).count() == 0


def test_languages_without_spaces_are_judged_by_the_whole_text(spark):
    digits = F.regexp_replace(F.sha2(F.col("doc_id").cast("string"), 512), "[a-f]", "0")
    rows = invented_documents(spark, 400).withColumn("text", F.concat(digits, F.translate("text", " ", ""))).cache()
    unseen = language.predicted_languages(rows).join(rows.select("doc_id", "lang"), "doc_id").filter("held_out").cache()
    assert unseen.count() > 60 and unseen.filter("lang_pred = lang").count() >= 0.97 * unseen.count()


def test_training_rows_stay_few_without_distinct_ids(spark, monkeypatch):
    trained, train = [], language.train_embeddings
    monkeypatch.setattr(language, "train_embeddings", lambda rows, *a: trained.append(len(rows)) or train(rows, *a))
    rows = invented_documents(spark, 2000).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, 7)).cache()
    repeated = rows.union(rows.limit(1).crossJoin(spark.range(2000)).drop("id"))
    for docs in (rows, repeated):
        language.train_language(docs, 200)
    assert all(100 < n < 230 for n in trained)


def test_parts_of_a_long_word_hold_all_its_subwords(monkeypatch):
    word = "日本語abc" * 9
    whole = sorted(b for part in language.subwords(word) for b in part)
    for size in (1, 5, 64):
        monkeypatch.setattr(language, "PART_BYTES", size)
        assert sorted(b for part in language.subwords(word) for b in part) == whole
    assert len(whole) == 2 * len(f"<{word}>".encode()) - 5


def test_tokenizers_come_from_the_named_folder():
    assert tokenizer_path("x", "/some/where") == os.path.join("/some/where", "x")

"""Phrase mining against a plain count on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hotelpulse.llm import collocations


def plain_collocations(rows, least, phrases):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        ranked = []
        for p, a in candidates.items():
            words = p.split(" ")
            if any(f" {p} " in f" {q} " and p != q and b >= a for q, b in candidates.items()):
                continue
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:phrases])]
    return sorted(found)


def texts(n, seed=0):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "été", "New", "York\u00a0City", "\0", "日本"]
    rows = []
    for _ in range(n):
        words = rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=rng.randrange(60))
        if rng.random() < 0.4:
            words[rng.randrange(len(words) + 1):0] = "The Quick brown fox jumps over".split()[:rng.randrange(3, 7)]
        rows.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "!"]) for w in words), rng.choice(["en", "en", "fr", None])))
    return rows


@pytest.mark.parametrize("capacity", [1 << 20, 64])
def test_phrases_equal_a_plain_count(spark, monkeypatch, capacity):
    monkeypatch.setattr(collocations, "CAPACITY", capacity)
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 500)
    rows = [*texts(500), (None, "en"), ("", None), ("alone", "de"), ("x y " * 3000, "de")]
    found = collocations.collocations(spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, n string"), 8, phrases=60)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 8, 60)


def test_summaries_never_lose_a_frequent_number():
    rng = np.random.default_rng(0)
    for capacity in (4, 50, 1000):
        numbers = rng.zipf(1.3, 20_000).astype(np.uint32)
        summary = collocations.Summary(100, capacity)
        for part in np.array_split(numbers, 40):
            summary.add(*np.unique(part, return_counts=True))
        values, counts = np.unique(numbers, return_counts=True)
        assert set(values[counts >= 100]) <= set(summary.frequent()) and summary.lost < 100


def test_no_texts_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0

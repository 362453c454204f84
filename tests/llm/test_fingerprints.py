"""Fingerprints by weighted sampling against plain calculations on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from hotelpulse.llm import fingerprints


def likeness(one, other):
    """Generalised Jaccard similarity of two texts' runs of five words."""
    a, b = (Counter(zip(*(t.split()[i:] for i in range(5)))) for t in (one, other))
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_estimates_weighted_similarity():
    rng, terms, errors = random.Random(1), fingerprints.Terms(), []
    for share in (0.1, 0.4, 0.7, 0.9) * 12:
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        refrain = " ".join(words[:9]) + " "
        one = refrain * rng.randrange(1, 30) + " ".join(words)
        cut = int(300 * share)
        other = refrain * rng.randrange(1, 30) + " ".join(words[:cut] + [f"x{i}" for i in range(300 - cut)])
        found = fingerprints.likeness(*fingerprints.signatures(terms.of(one), terms.of(other)))
        errors.append(found - likeness(one, other))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_signatures_depend_on_the_text_alone():
    terms = fingerprints.Terms()
    long = " ".join(str(i % 4000) for i in range(9000))
    for text in ("", "one", "a b c d e f", long, "今日は天気がいいです" * 40):
        alone = fingerprints.signatures(terms.of(text))[0]
        beside = fingerprints.signatures(terms.of("other words " * 9), terms.of(text), terms.of(long))[1]
        assert (alone == beside).all() and alone.any() == bool(text)
    near = fingerprints.signatures(terms.of("今日は天気がいいですね" * 40), terms.of("今日は天気がいいですね" * 38 + "また明日"))
    assert fingerprints.likeness(*near) > 0.6


@pytest.mark.parametrize("rows", [0, 1, 2, 90])
def test_every_document_is_compared_with_the_next(spark, rows):
    rng = random.Random(rows)
    texts = [" ".join(rng.choices("abcdefgé日", k=rng.randrange(60))) for _ in range(rows)]
    docs = [(i * 3 - 7, t or None, "x") for i, t in enumerate(texts)]
    found = fingerprints.fingerprinted(spark.createDataFrame(docs[::-1], "doc_id bigint, text string, part string").repartition(7)).collect()
    by_id, terms = {r["doc_id"]: r for r in found}, fingerprints.Terms()
    assert len(found) == rows == len(by_id)
    for i, (doc_id, _, _) in enumerate(docs):
        text, after, row = texts[i], texts[(i + 1) % rows], by_id[doc_id]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        own, changed, following = (fingerprints.signatures(terms.of(t))[0] for t in (text, edited, after))
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["fingerprint"], row["edited_fingerprint"]) == (own.tobytes().hex(), changed.tobytes().hex())
        assert (row["near_edited"], row["near_next"]) == (fingerprints.likeness(own, changed), fingerprints.likeness(own, following))


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f")] * 5 + [(1, "a b c d e f"), (1, None), (1, None)], "doc_id bigint, text string")
    found = fingerprints.fingerprinted(docs).collect()
    assert Counter(r["doc_id"] for r in found) == {None: 5, 1: 3}
    assert len({r["fingerprint"] for r in found if r["n_chars"]}) == 1 and sum(r["near_next"] == 1 for r in found) >= 5

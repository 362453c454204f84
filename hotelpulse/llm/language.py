"""Language of documents from averaged embeddings of hashed subwords.

A text is the mean of its subwords' vectors, and a linear softmax on that mean gives the
languages' probabilities. As both steps are linear, a trained model is one row of numbers
per subword, and per word once it was seen. It is trained by stochastic gradient descent on
a bounded sample. Rows kept back from training set how confident an answer may sound and
from which confidence on it should be trusted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.storage import row_key, stored, table
from hotelpulse.llm.words import WordTable

BUCKETS = 1 << 14
PART_BYTES = 1 << 16
SAMPLE_ROWS = 4_000
PRECISION = 0.99
UNKNOWN = "und"


def subwords(word: str) -> Iterator[list[int]]:
    """The buckets of a word's runs of three and four bytes, its edges marked; none without a letter.

    They come in parts, as a text without spaces is a single word.
    """
    if not any(map(str.isalpha, word)):
        return
    marked = f"<{word.lower()}>".encode()
    for start in range(0, len(marked), PART_BYTES):
        part = marked[start:start + PART_BYTES + 3]  # the last runs reach into the next part
        yield [crc32(part[i:i + n]) % BUCKETS for n in (3, 4) for i in range(min(PART_BYTES, len(part) - n + 1))]


def subword_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    words = Counter((text or "").split())
    counts = np.zeros(BUCKETS, np.float32)
    for word, n in words.items():
        for part in subwords(word):
            np.add.at(counts, part, n)
    at = np.flatnonzero(counts)
    return at, counts[at]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_embeddings(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, width: int = 8, epochs: int = 4,
                     batch: int = 32, rate: float = 2.0, seed: int = 0) -> np.ndarray:
    """Train on sparse subword counts; the logits each subword adds, as (subwords, classes)."""
    rng = np.random.default_rng(seed)
    vectors, weights = rng.standard_normal((BUCKETS, width)) / width, np.zeros((width, classes))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(rows))
        for chosen in np.split(order, range(batch, len(order), batch)):
            used = [rows[i] for i in chosen]
            at, share = np.concatenate([r[0] for r in used]), np.concatenate([r[1] / r[1].sum() for r in used])
            doc = np.repeat(np.arange(len(used)), [len(r[0]) for r in used])
            mean = np.zeros((len(used), width))
            np.add.at(mean, doc, vectors[at] * share[:, None])
            wrong = softmax(mean @ weights)
            wrong[np.arange(len(used)), y[chosen]] -= 1
            pull = wrong @ weights.T
            weights -= step * mean.T @ wrong
            np.add.at(vectors, at, -step * pull[doc] * share[:, None])
    return vectors @ weights


@dataclass
class LanguageModel:
    """What each subword adds for each language, how sharp the softmax is, and the least trusted score."""

    languages: list[str]
    logits: np.ndarray
    sharpness: float = 1.0
    trusted: float = 0.0

    def predict(self, text: Column) -> Column:
        """``lang_pred``, ``score`` and ``trusted`` of a text."""
        languages, sharpness, trusted = self.languages, self.sharpness, self.trusted
        per_subword = np.c_[np.ones(len(self.logits)), self.logits].astype(np.float32)

        def describe(word: str) -> np.ndarray:
            return sum((per_subword[part].sum(axis=0, dtype=float) for part in subwords(word)), np.zeros(per_subword.shape[1]))

        @F.pandas_udf("lang_pred string, score double, trusted boolean")
        def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            words = WordTable(describe, per_subword.shape[1])
            for texts in batches:
                sums = np.array([sum((part.sum(axis=0, dtype=float) for part in words.of(t)), np.zeros(per_subword.shape[1])) for t in texts])
                sums = sums.reshape(len(texts), -1)
                known = (sums[:, 0] > 0) & bool(languages)
                p = softmax(sharpness * sums[:, 1:] / np.maximum(sums[:, :1], 1)) if languages else np.zeros((len(texts), 1))
                best, score = p.argmax(axis=1), np.where(known, p.max(axis=1), 0.0)
                yield pd.DataFrame({"lang_pred": [languages[b] if k else UNKNOWN for b, k in zip(best, known)], "score": score, "trusted": known & (score >= trusted)})

        return predicted(text)


def train_language(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``sample_rows`` documents, or all if there are fewer.

    Rows without text or language teach nothing, and repeated rows teach once. Every fifth row
    only sets the sharpness and the trusted score, above which at least 99 in 100 answers were right.
    """
    known = docs.filter("text is not null and lang is not null").select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text", "lang")
    different = known.agg(F.approx_count_distinct("key", 0.02)).first()[0]
    share = min(1.0, sample_rows / max(different, 1))
    sample = known.filter(F.pmod("key", F.lit(1 << 30)) < max(1, int(share * (1 << 30)))).dropDuplicates(["key", "lang"])

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = [subword_counts(t) for t in rows["text"]]
            yield pd.DataFrame({"key": rows["key"], "lang": rows["lang"], "at": [c[0].tobytes() for c in counts], "n": [c[1].tobytes() for c in counts]})

    rows = stored(sample.mapInPandas(counted, "key bigint, lang string, at binary, n binary"), "subwords").toPandas()
    rows = rows[rows["at"].map(len) > 0].sort_values(["key", "lang"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1)))
    y = np.searchsorted(languages, rows["lang"].to_numpy(str))
    data = [(np.frombuffer(at, np.int64), np.frombuffer(n, np.float32)) for at, n in zip(rows["at"], rows["n"])]
    kept = np.arange(len(data)) % 5 == 4
    logits = train_embeddings([d for d, k in zip(data, kept) if not k], y[~kept], len(languages))
    if not kept.any():
        return LanguageModel(languages, logits)
    unseen = np.array([(logits[at] * (n / n.sum())[:, None]).sum(axis=0) for (at, n), k in zip(data, kept) if k])
    truth, index = y[kept], np.arange(int(kept.sum()))
    sharpness = min(2.0 ** np.arange(-3, 4, 0.5), key=lambda s: -np.log(softmax(s * unseen)[index, truth] + 1e-12).mean())
    p = softmax(sharpness * unseen)
    score, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(-score, kind="stable")
    precise = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * (index + 1))
    return LanguageModel(languages, logits, float(sharpness), float(score[order][precise[-1]]) if len(precise) else 1.0)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model learned from those that aren't held out.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. Returns a row per input
    row: ``doc_id``, ``held_out``, ``lang_pred``, its probability ``score``, and ``trusted``,
    false where the answer is better rejected. Null texts and those without a letter are
    ``und`` with score 0, as all are if no row has a language. Repeated rows get equal
    answers. An empty table gives an empty result.
    """
    model = train_language(docs.filter(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Every document with its predicted language."""
    return predicted_languages(table(spark, tables_dir, "documents"))

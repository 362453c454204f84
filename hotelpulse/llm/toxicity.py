"""Toxicity of documents from a few dense features and boosted trees.

The word list isn't fixed: it is learned from the labelled documents, as the beginnings
of words that toxic ones use more than others, so it covers every language that the labels
do. Trees then weigh how dense such words are, how close they stand to "you", capitals,
exclamation and disguised spelling. Labels are learned from a bounded sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.boosting import BoostedTrees, isotonic
from hotelpulse.llm.storage import stored, table
from hotelpulse.llm.tokens import slices
from hotelpulse.llm.words import WordTable

SAMPLE_ROWS = 12_000
LEXICON_ENTRIES = 5_000
FOLDS = 3
#: Forms of "you" in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros tus".split())
#: Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!*", "oleastasi*")
NEAR_WORDS = 5


#: Letters, vowel signs included, of scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LETTERS = re.compile(f"[\\w{UNSPACED}]+")
LETTERS_AND_SIGNS = re.compile(f"[\\w{UNSPACED}]+[^\\w{UNSPACED}]*|[^\\w{UNSPACED}]+")
UNSPACED_LETTERS = re.compile(f"[{UNSPACED}]{{2,}}")
LONG_WORD = 24
UNIT_CHARS = 64
#: Most letters of a word-list entry that can begin inside a word.
INNER_LETTERS = 5


def units(text: str) -> list[str]:
    """The words of a text with their signs; a long run without white space is cut into short parts.

    Parts of a run of letters share some, so that each piece of it lies whole in one of them.
    """
    words = text.split()
    if max(map(len, words), default=0) <= LONG_WORD:
        return words
    cut = []
    for word in words:
        if len(word) <= LONG_WORD:
            cut.append(word)
            continue
        for run in LETTERS_AND_SIGNS.findall(word):
            cut += [run[i:i + UNIT_CHARS + INNER_LETTERS - 1] for i in range(0, max(len(run) - INNER_LETTERS + 1, 1), UNIT_CHARS)]
    return cut


def beginnings(word: str) -> tuple[str, str]:
    """The word-list entries a word can match: its first five letters, and its first three."""
    return word[:5], word[:3] + "~"


def inner_entries(word: str) -> list[str]:
    """Entries that a lower-case word can match further inside.

    These are the beginnings of words after a sign, and where no spaces part the words,
    every short piece.
    """
    if len(word) <= LONG_WORD and word.isascii() and word.isalpha():
        return []
    runs = LETTERS.findall(word)
    found = [b for run in runs[1:] if len(run) > 2 for b in beginnings(run)]
    found += [run[i:i + INNER_LETTERS] for run in runs if len(run) > LONG_WORD for i in range(len(run) - INNER_LETTERS + 1)]
    return found + [run[i:i + n] for run in UNSPACED_LETTERS.findall(word) for n in (2, 3, 4) for i in range(len(run) - n + 1)]


def plain_word(word: str) -> str:
    """A word in lower case, without the signs around it."""
    start, end = 0, len(word)
    while start < end and not (word[start].isalnum() or word[start] == "_"):
        start += 1
    while start < end and not (word[end - 1].isalnum() or word[end - 1] == "_"):
        end -= 1
    return word[start:end].lower()


def count_beginnings(sample: DataFrame) -> DataFrame:
    """In how many toxic and other documents of each fold an entry occurs."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[tuple[str, int, int]] = Counter()
        for rows in batches:
            for text, toxic, fold in zip(rows["text"], rows["toxic"], rows["fold"]):
                words = {plain_word(w) for part in slices(text or "") for w in units(part)}
                seen.update((b, toxic, fold) for b in {b for w in words for b in (*beginnings(w), *inner_entries(w))})
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["entry", "toxic", "fold", "n"])

    counted = sample.mapInPandas(count, "entry string, toxic int, fold int, n bigint")
    return counted.groupBy("entry").agg(*[F.sum(F.when((F.col("toxic") == t) & (F.col("fold") == f), F.col("n")).otherwise(0)).alias(f"n{t}{f}")
                                          for t in (0, 1) for f in range(FOLDS)])


def learn_lexicons(sample: DataFrame, sizes: np.ndarray) -> list[dict[str, float]]:
    """Word lists with weights: one without each fold, and last one from all of them.

    ``sizes[toxic, fold]`` counts documents. The weight is the log of how many times likelier
    an entry is in a toxic document, and entries seen in under three don't count.
    """
    counts = count_beginnings(sample)
    toxic = sum(F.col(f"n1{f}") for f in range(FOLDS))
    ratio = (toxic + 0.5) / (sum(F.col(f"n0{f}") for f in range(FOLDS)) + 0.5)
    rows = counts.filter(toxic >= 3).orderBy(F.desc(F.log(ratio) * F.sqrt(toxic)), "entry").limit(LEXICON_ENTRIES).collect()
    found = []
    for left_out in (*range(FOLDS), None):
        use = [f for f in range(FOLDS) if f != left_out]
        clean, bad = sizes[:, use].sum(axis=1)
        lexicon = {}
        for r in rows:
            n0, n1 = (sum(r[f"n{t}{f}"] for f in use) for t in (0, 1))
            weight = float(np.log((n1 + 0.5) / (bad + 1)) - np.log((n0 + 0.5) / (clean + 1)))
            if n1 >= 2 and weight > 1:
                lexicon[r["entry"]] = weight
        found.append(lexicon)
    return found


class Features:
    """The features of a text under a word list."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.table = WordTable(self.describe, 11, units)

    def describe(self, word: str) -> tuple[float, ...]:
        """Strongest entry, entries, their sum, strong ones, words, "you", capitals, letters, other signs, ! and ?, disguised."""
        plain = plain_word(word)
        undone = plain.translate(DISGUISE)
        weights = [max(self.lexicon.get(b, 0.0) for b in beginnings(undone) + beginnings(plain))]
        weights += [self.lexicon[b] for b in inner_entries(plain) if b in self.lexicon]
        letters = sum(c.isalpha() for c in word)
        disguised = undone != plain and letters > 0
        return (max(weights), sum(w > 0 for w in weights), sum(weights), sum(w > 3 for w in weights), max(letters // LONG_WORD, 1), plain in SECOND_PERSON,
                sum(c.isupper() for c in word), letters, len(word) - letters, word.count("!") + word.count("?"), disguised)

    def of(self, text: str | None) -> np.ndarray:
        sums, strongest, close = np.zeros(11), 0.0, 0
        for rows in self.table.of(text):
            if not len(rows):
                continue
            sums += rows.sum(axis=0, dtype=float)
            strongest = max(strongest, float(rows[:, 0].max()))
            at = np.flatnonzero(rows[:, 0] > 0)
            if len(at) and rows[:, 5].any():
                you = np.flatnonzero(rows[:, 5])
                after = np.searchsorted(you, at)
                gap = np.minimum(np.abs(you[np.minimum(after, len(you) - 1)] - at), np.abs(you[np.maximum(after - 1, 0)] - at))
                close += int((gap <= NEAR_WORDS).sum())
        _, hits, weight, strong, words, _, capitals, letters, others, calls, disguised = sums
        n, chars = max(words, 1), max(letters + others, 1)
        return np.array([hits / n, weight / n, strongest, strong, strong / n, close / n, capitals / max(letters, 1), others / chars, calls / chars, disguised / n, np.log1p(words)])


@dataclass
class ToxicityModel:
    """A word list, trees over its features, and the curve that makes their sum a probability."""

    lexicon: dict[str, float]
    trees: BoostedTrees
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic."""
        lexicon, trees, curve = self.lexicon, self.trees, self.curve

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            features = Features(lexicon)
            for texts in batches:
                x = np.array([features.of(t) for t in texts]).reshape(len(texts), -1)
                yield pd.Series(np.interp(trees.margin(x), *curve) if len(x) else np.zeros(0))

        return scored(text)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``sample_rows`` labelled documents are used, or all if there are fewer. Features are
    made with a word list that doesn't know the document, and so are the scores that the
    curve is fitted to. Without labels every score is 0.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = stored(known.filter(place < int(share * (1 << 30))).withColumn("fold", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(FOLDS)).cast("int")), "labelled")
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic", "fold"), "sample")
    sizes = np.zeros((2, FOLDS))
    for r in sample.groupBy("toxic", "fold").count().collect():
        sizes[int(r["toxic"] > 0), r["fold"]] = r["count"]
    if not sizes.sum():
        return ToxicityModel({}, BoostedTrees(), (np.array([0.0]), np.array([0.0])))
    lexicons = learn_lexicons(sample, sizes)

    def measured(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = [Features(lexicon) for lexicon in lexicons]
        for rows in batches:
            yield pd.DataFrame({"x": [features[f].of(t) for t, f in zip(rows["text"], rows["fold"])], "toxic": rows["toxic"], "fold": rows["fold"]})

    rows = sample.mapInPandas(measured, "x array<double>, toxic int, fold int").toPandas()  # a bounded sample, some numbers a row
    rows = rows.iloc[np.lexsort(np.stack(rows["x"]).T)]
    x, y, fold = np.stack(rows["x"]), (rows["toxic"] > 0).to_numpy(float), rows["fold"].to_numpy()
    unseen = np.zeros(len(y))
    for f in range(FOLDS):
        if (fold == f).any() and (fold != f).any():
            unseen[fold == f] = BoostedTrees().fit(x[fold != f], y[fold != f]).margin(x[fold == f])
    return ToxicityModel(lexicons[-1], BoostedTrees().fit(x, y), isotonic(unseen, y))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model learned from those that aren't held out.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.
    Null counts as an empty text. Repeated rows get equal scores. An empty table gives an
    empty result.
    """
    model = train_toxicity(docs.filter(~held_out(F.col("doc_id"))), labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted to be toxic, all columns as they were."""
    model = train_toxicity(docs.filter(~held_out(F.col("doc_id"))), labels)
    return docs.filter(model.score(docs["text"]) < 0.5)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Every document with its probability of being toxic."""
    return toxicity_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))

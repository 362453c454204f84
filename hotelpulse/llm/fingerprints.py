"""Fingerprints of documents whose agreement estimates how alike the texts are.

A text is the bag of its runs of five words. Consistent weighted sampling draws one of them
``SAMPLES`` times, each in proportion to how often it occurs, and with random numbers that
depend on the run alone. So two texts agree in a draw with a probability equal to their
generalised Jaccard similarity: the sum of the lesser of both counts over that of the greater.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.storage import stored, table

SHINGLE_WORDS = 5
SAMPLES = 64
#: Longer runs without white space, as in scripts that don't use it, count letter by letter.
LONG_WORD = 40
CACHED_WORDS = 500_000
TERMS_AT_ONCE = 1024

ODD = np.uint64(0x9E3779B97F4A7C15)
DRAWS = np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits look random."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    return x ^ (x >> np.uint64(29))


class Terms(dict):
    """Hashes of words, kept from text to text."""

    def __missing__(self, word: str) -> int:
        hashed = xxhash.xxh64_intdigest(word)
        if len(word) <= LONG_WORD:
            self[word] = hashed
        return hashed

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's distinct runs of words as numbers, and how often each occurs. A shorter text is one run."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = text.split()
        if max(map(len, words), default=0) > LONG_WORD:
            words = [part for word in words for part in (word if len(word) > LONG_WORD else (word,))]
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(SHINGLE_WORDS, len(words))
        runs = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
        for i in range(size):
            runs = runs * ODD + hashes[i:i + len(runs)]
        return np.unique(mixed(runs), return_counts=True)


def gamma(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Gamma-distributed numbers (shape 2) from two times 16 random bits."""
    return -np.log((one + np.float32(0.5)) * (other + np.float32(0.5)) / np.float32(1 << 32))


def signatures(*bags: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """``SAMPLES`` bytes for each bag of terms and counts; zeros without a term.

    For every draw a term has two gamma-distributed numbers, a step and a value, and a uniform
    offset. Its level is the count's logarithm rounded down to the term's own steps, so that most
    changes of a count leave it alone. The term with the least value for its level wins, and a
    byte stands for it and its level. What bags have in common is worked out once.
    """
    terms, counts = (np.concatenate(parts) for parts in zip(*bags))
    _, place, of_bag = np.unique(mixed(terms + counts.astype(np.uint64) * ODD), return_index=True, return_inverse=True)
    terms, logs = terms[place], np.log(counts[place]).astype(np.float32)
    members = [np.sort(m) for m in np.split(of_bag, np.cumsum([len(b[0]) for b in bags])[:-1])]
    least, won = np.full((len(bags), SAMPLES), np.inf, np.float32), np.zeros((len(bags), SAMPLES), np.uint64)
    for start in range(0, len(terms), TERMS_AT_ONCE):
        part, log = terms[start:start + TERMS_AT_ONCE], logs[start:start + TERMS_AT_ONCE]
        bits = mixed(part[:, None] ^ DRAWS)
        quarters = bits.view(np.uint16)
        step, value = gamma(quarters[:, ::4], quarters[:, 1::4]), gamma(quarters[:, 2::4], quarters[:, 3::4])
        offset = ((bits * ODD).view(np.uint16)[:, 3::4] + np.float32(0.5)) / np.float32(1 << 16)
        level = np.zeros_like(step)
        often = np.flatnonzero(log)
        level[often] = np.floor(log[often, None] / step[often] + offset[often])
        rank = np.log(value) - step * (level - offset + 1)
        for bag, member in enumerate(members):
            own = member[np.searchsorted(member, start):np.searchsorted(member, start + TERMS_AT_ONCE)] - start
            if not len(own):
                continue
            best = own[rank[own].argmin(axis=0)]
            drawn = rank[best, np.arange(SAMPLES)]
            chosen = mixed(part[best] + level[best, np.arange(SAMPLES)].astype(np.int64).astype(np.uint64) * ODD + DRAWS)
            nearer = drawn < least[bag]
            least[bag], won[bag] = np.where(nearer, drawn, least[bag]), np.where(nearer, chosen, won[bag])
    return list((won >> np.uint64(56)).astype(np.uint8))


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated similarity of two signatures' texts, less what equal bytes owe to chance."""
    return max(0.0, (float((one == other).mean()) - 1 / 256) / (1 - 1 / 256))


def compared(terms: Terms, text: str, following: str) -> tuple[dict[str, object], np.ndarray]:
    """A text's fingerprint beside that of its edited version, and its signature.

    In the edited version, the last quarter gives way to the beginning of the following text.
    """
    cut = len(text) // 4
    edited = text[:len(text) - cut] + following[:cut]
    own, after_edit = signatures(terms.of(text), terms.of(edited))
    return {"n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(), "fingerprint": own.tobytes().hex(),
            "edited_fingerprint": after_edit.tobytes().hex(), "near_edited": likeness(own, after_edit)}, own


RESULT = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
ENDS = "part int, first string, last string"
ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}


def batch(found: list[dict[str, object]], columns: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(found, pa.schema([(name, ARROW[type_]) for name, type_ in map(str.split, columns.split(", "))]))


def compare_in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of an ordered partition with the one after it.

    What follows the last one lies in another partition, so it comes back with its text in
    ``last`` and no result. The first one has its text in ``first``, for the partition before.
    """
    terms, part, held, waiting, signed = Terms(), TaskContext.get().partitionId(), None, None, None
    for rows in batches:
        found = []
        for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
            text = text or ""
            if held is None:
                held = {"doc_id": doc_id, "part": part, "first": text}, text
                continue
            result, own = compared(terms, held[1], text)
            if waiting is not None:
                found.append(waiting | {"near_next": likeness(signed, own)})
            waiting, signed, held = held[0] | result, own, ({"doc_id": doc_id, "part": part}, text)
        yield batch(found, f"{RESULT}, {ENDS}")
    if waiting is not None:
        yield batch([waiting | {"near_next": likeness(signed, signatures(terms.of(held[1]))[0])}], f"{RESULT}, {ENDS}")
    if held is not None:
        yield batch([held[0] | {"last": held[1]}], f"{RESULT}, {ENDS}")


def compare_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts in ``last`` with those in ``first``."""
    terms = Terms()
    for rows in batches:
        found = []
        for doc_id, last, first in zip(*(rows[c].to_pylist() for c in ("doc_id", "last", "first"))):
            result, own = compared(terms, last, first)
            found.append({"doc_id": doc_id} | result | {"near_next": likeness(own, signatures(terms.of(first))[0])})
        yield batch(found, RESULT)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare both and the next document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row with
    ``doc_id``, ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Documents follow one another by ascending doc_id, those
    without one first, and after the last comes the first. Null counts as an empty text, whose
    fingerprint is all zeros. Equal texts have equal fingerprints. Repeated rows are neighbours.
    A single document is its own neighbour, and an empty table gives an empty result.
    """
    # the row's number only parts repeated rows, so that a mass of them can lie in many partitions
    order = ["doc_id", "key", "number"]
    numbered = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("key"), F.monotonically_increasing_id().alias("number"))
    ordered = numbered.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    rows = stored(ordered.mapInArrow(compare_in_order, f"{RESULT}, {ENDS}"), "compared")
    parts = rows.filter("last is not null").select("part")  # one row each, so the window is short
    after = Window.orderBy("part")
    following = parts.select(F.col("part"), F.coalesce(F.lead("part").over(after), F.first("part").over(after)).alias("next_part"))
    firsts = rows.filter("first is not null").select(F.col("part").alias("next_part"), "first")
    ends = rows.filter("last is not null").select("doc_id", "part", "last").join(following, "part").join(firsts, "next_part")
    names = [c.split()[0] for c in RESULT.split(", ")]
    return rows.filter("last is null").select(*names).union(ends.select("doc_id", "last", "first").mapInArrow(compare_ends, RESULT))


def document_fingerprints(spark, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint, that of an edited version, and how near both and the next document are."""
    return fingerprinted(table(spark, tables_dir, "documents"))

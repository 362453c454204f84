"""Phrases whose words occur together far more often than apart.

Only phrases seen often enough matter, but most runs of words are rare, and a table of all of
them would be far larger than the texts. So rare ones go first: runs are hashed, spread over
partitions by their hash, and each partition keeps a Misra-Gries summary. Its capacity is chosen
so that no run seen often enough can drop out. A second pass over the texts counts the
surviving runs exactly, by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.storage import stored, table

LEAST_COUNT = 100
LONGEST = 5
PHRASES = 2_000
UNKNOWN = "und"

BREAK = b"."
#: Signs and line ends that no phrase spans, all mapped to one; capitals A to Z become small.
PLAIN = bytes.maketrans(b".,;:!?\n\v\f\r" + bytes(range(65, 91)), BREAK * 10 + bytes(range(97, 123)))
CACHED_WORDS = 500_000
PART_BYTES = 1 << 20
WORDS_AT_ONCE = 1 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)

#: Runs that a partition's summary holds.
CAPACITY = 1 << 20
#: Runs in a row sent to a summary; small, as Spark hands Python thousands of rows at once.
ROW_RUNS = 1024
FILTER_BITS = 27


class WordHashes(dict):
    """A number other than 0 for each word, and 0 for a break."""

    def __missing__(self, word: bytes) -> int:
        self[word] = hashed = 0 if word == BREAK else xxhash.xxh64_intdigest(word) | 1
        return hashed

    def of(self, text: str | None, lang: str) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """The words and breaks of a text, and their numbers, which differ by language; a huge text comes in parts."""
        plain, salt, start = (text or "").encode().translate(PLAIN) + BREAK, np.uint64(xxhash.xxh64_intdigest(lang) | 1), 0
        while start < len(plain):
            if len(self) > CACHED_WORDS:
                self.clear()
            end = plain.find(BREAK, start + PART_BYTES) + 1 or len(plain)
            words = plain[start:end].replace(BREAK, b" . ").split()
            yield words, np.fromiter(map(self.__getitem__, words), np.uint64, len(words)) * salt
            start = end


def runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the hash of the run that begins at each word, and whether it holds no break."""
    hashes, whole = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    for size in range(1, min(longest, len(words)) + 1):
        end = len(words) - size + 1
        hashes, whole = hashes[:end] * ODD + words[size - 1:], whole[:end] & (words[size - 1:] > 0)
        spread = (hashes ^ (hashes >> np.uint64(32))) * ODD
        yield size, spread ^ (spread >> np.uint64(29)), whole


class RunFilter:
    """A bitmap of bounded size that knows all runs put into it, and few others."""

    def __init__(self, shift: int, bits: np.ndarray):
        self.shift, self.bits, self.mask = np.uint64(shift), bits, np.uint64(8 * len(bits) - 1)

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift & self.mask
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Summary:
    """Misra-Gries counts of numbers: each is too low by at most ``lost``, and so are those not kept."""

    def __init__(self, least_count: int, capacity: int):
        self.least_count, self.capacity, self.lost = least_count, capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(parts) for parts in zip((self.keys, self.counts), *self.waiting))
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1))
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(keys) > self.capacity:
            excess = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            if self.lost + excess < self.least_count:  # else more room, as a frequent run could get lost
                self.lost += excess
                keys, counts = keys[counts > excess], counts[counts > excess] - excess
            else:
                self.capacity *= 2
        self.keys, self.counts = keys, counts

    def frequent(self) -> np.ndarray:
        """All numbers that may have occurred ``least_count`` times."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.least_count]


def frequent_runs(docs: DataFrame, sizes: range, least_count: int, bucket_bits: int, pairs: RunFilter | None = None) -> DataFrame:
    """``run``, the leading bits of the hash, of all runs of words that occur ``least_count`` times, and of few others.

    With ``pairs``, only runs count whose neighbouring words all form pairs known to it.
    """
    shift = 32 - bucket_bits  # the leading bits choose the bucket, the next 32 tell runs apart in it

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_, held, size = WordHashes(), [], 0

        def counted() -> pa.RecordBatch:
            found, known = [], None
            for n, hashes, whole in runs(np.concatenate(held or [np.zeros(0, np.uint64)]), sizes[-1]):
                if pairs and n == 2:
                    known = pairs.knows(hashes)
                if n in sizes:
                    if pairs:
                        for i in range(n - 1):
                            whole = whole & known[i:i + len(whole)]
                    found.append(hashes[whole] >> np.uint64(shift))
            keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            ends = np.searchsorted(keys, np.arange((1 << bucket_bits) + 1, dtype=np.uint64) << np.uint64(32))
            cuts = [(b, i, min(i + ROW_RUNS, end)) for b, (start, end) in enumerate(zip(ends, ends[1:])) for i in range(start, end, ROW_RUNS)]
            keys, counts = keys.astype(np.uint32), counts.astype(np.uint32)
            return pa.record_batch({"bucket": pa.array([b for b, _, _ in cuts], pa.int32()),
                                    "runs": pa.array([keys[i:j].tobytes() for _, i, j in cuts], pa.binary()),
                                    "counts": pa.array([counts[i:j].tobytes() for _, i, j in cuts], pa.binary())})

        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                for _, numbers in table_.of(text.as_py(), lang.as_py()):
                    held.append(numbers)
                    size += len(numbers)
                    if size > WORDS_AT_ONCE:
                        yield counted()
                        held, size = [], 0
        yield counted()

    def summarised(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, summary = None, None

        def frequent() -> pa.RecordBatch:
            return pa.record_batch({"run": pa.array(summary.frequent().astype(np.int64) + (bucket << 32), pa.int64())})

        for rows in batches:
            for b, keys, counts in zip(*(rows[c] for c in ("bucket", "runs", "counts"))):
                if b.as_py() != bucket:
                    if summary:
                        yield frequent()
                    bucket, summary = b.as_py(), Summary(least_count, CAPACITY)
                summary.add(np.frombuffer(keys.as_py(), np.uint32), np.frombuffer(counts.as_py(), np.uint32).astype(np.int64))
        if summary:
            yield frequent()

    spread = docs.mapInArrow(hashed, "bucket int, runs binary, counts binary").repartition("bucket").sortWithinPartitions("bucket")
    return stored(spread.mapInArrow(summarised, "run bigint"), "frequent-runs")


def run_filter(found: DataFrame, bucket_bits: int) -> RunFilter:
    """A bitmap of the runs in ``found``, with 32 bits for each as long as that is below 16 MB in all."""
    bits = min(max((32 * found.count()).bit_length(), 16), FILTER_BITS)
    piece_bits = min(bits, 19)

    def drawn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, np.ndarray] = {}
        for rows in batches:
            at = np.asarray(rows["at"])
            for piece in np.unique(at >> piece_bits):
                pieces.setdefault(int(piece), np.zeros(1 << piece_bits, bool))[at[at >> piece_bits == piece] & (1 << piece_bits) - 1] = True
        yield pa.record_batch({"piece": pa.array(list(pieces), pa.int32()),
                               "bits": pa.array([np.packbits(p, bitorder="little").tobytes() for p in pieces.values()], pa.binary())})

    at = found.select(F.col("run").bitwiseAND(F.lit((1 << bits) - 1)).alias("at")).distinct()
    whole = np.zeros((1 << bits - piece_bits, 1 << piece_bits - 3), np.uint8)
    for row in at.repartition(F.shiftright("at", piece_bits)).mapInArrow(drawn, "piece int, bits binary").collect():  # each piece once
        whole[row["piece"]] |= np.frombuffer(row["bits"], np.uint8)
    return RunFilter(32 - bucket_bits, whole.ravel())


def phrase_counts(docs: DataFrame, known: RunFilter, least_count: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases that occur ``least_count`` times; the empty phrase counts all words."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_, counts = WordHashes(), {}

        def batch() -> pa.RecordBatch:
            langs, phrases, times = zip(*((lang, *c) for lang, own in counts.items() for c in own.items())) if counts else ((), (), ())
            return pa.record_batch({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.binary()), "n": pa.array(times, pa.int64())})

        for rows in batches:
            for text, lang in zip(rows["text"].to_pylist(), rows["lang"].to_pylist()):
                own = counts.setdefault(lang, Counter())
                for words, hashes in table_.of(text, lang):
                    own[b""] += int((hashes > 0).sum())
                    for size, found, whole in runs(hashes, longest):
                        own.update([b" ".join(words[i:i + size]) for i in np.flatnonzero(whole & known.knows(found)).tolist()])
            if sum(map(len, counts.values())) > CACHED_WORDS:
                yield batch()
                counts.clear()
        yield batch()

    found = docs.mapInArrow(counted, "lang string, phrase binary, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(found.filter((F.col("n") >= least_count) | (F.octet_length("phrase") == 0)).withColumn("phrase", F.col("phrase").cast("string")), "phrases")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, phrases: int = PHRASES) -> DataFrame:
    """The most telling phrases of each language.

    Takes ``text`` and ``lang``; other columns are ignored. A phrase has 2 to ``longest`` words, no
    sign or line end between them, and occurs ``least_count`` times or more. Cut in two after its
    first k words, it scores 1000 x a x n / (l x r), rounded down: ``a`` is how often it occurs,
    ``l`` and ``r`` how often its parts do and ``n`` the number of words; the cut with the least
    score counts. Phrases that never occur outside a longer one are left out. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the first ``phrases`` of each
    language. A null text is empty and a null lang ``und``. Repeated rows count as often as they
    occur. An empty table gives an empty result.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    # at most size / 2 words, and about twice as many runs of a pass; half the capacity is left for chance
    bucket_bits = min(max((2 * size // (CAPACITY * least_count)).bit_length(), 5), 20)
    short = frequent_runs(texts, range(1, 3), least_count, bucket_bits)
    long = frequent_runs(texts, range(3, longest + 1), least_count, bucket_bits, run_filter(short, bucket_bits))
    counts = phrase_counts(texts, run_filter(short.union(long), bucket_bits), least_count, longest)
    return best_phrases(counts, phrases)


def joined(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def best_phrases(counts: DataFrame, phrases: int) -> DataFrame:
    """Score phrases by ``counts`` (``lang``, ``phrase``, ``n``), which hold all their parts."""
    totals = counts.filter("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    candidates = counts.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    k, size = F.col("k"), F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined("words", F.lit(1), k).alias("left"), joined("words", k + 1, size - k).alias("right"))
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)) for side, n in (("left", "l"), ("right", "r")))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    score = F.expr("1000 * cast(a as decimal(17, 0)) * cast(total as decimal(17, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    least = scored.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "total")).alias("cut"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"))
    longer = candidates.filter(size > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = least.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (F.col("longer") < F.col("cut.a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= phrases)
    return ranked.select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")


def document_collocations(spark, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language in the documents."""
    return collocations(table(spark, tables_dir, "documents"))

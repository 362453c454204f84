"""Packing of documents into training sequences of a fixed number of tokens.

How to pack depends only on how many pieces there are of each length, and there are no
more lengths than a sequence has tokens. So Spark counts the pieces by length, a plan is
made from the counts alone, and every piece then looks up its place by its number among
the pieces of its length. The plan stays as small for a trillion pieces as for a thousand.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.storage import stored, table
from hotelpulse.llm.tokens import encoder, tokenizer_path

CAPACITY = 2048
END_ID = 0
#: Pieces of one length are numbered in this many groups at a time.
NUMBERING_GROUPS = 1024


def exact_fill(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``; ``left`` counts pieces by length."""
    if left[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        """The pair of that sum with the longest first part up to ``most``."""
        first = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        fits = first[(left[first] > 0) & (left[total - first] > (first * 2 == total))]
        return (int(fits[0]), int(total - fits[0])) if len(fits) else None

    if two := pair(gap, gap):
        return two
    for first in range(gap - 2, (gap + 2) // 3 - 1, -1):
        if left[first]:
            left[first] -= 1  # it can't be in the pair as well
            two = pair(gap - first, first)
            left[first] += 1
            if two:
                return (first, *two)
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and in how many sequences, given pieces by length.

    Going from long to short, a length takes the one to three shorter or equal ones that
    fill its sequence exactly, as often as all of them are there. What has no exact
    complement goes, longest first, to the fullest sequence that has room.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            rest = exact_fill(capacity - length, left)
            left[length] += 1
            if not rest:
                break
            need = Counter((length, *rest))
            times = int(min(left[n] // k for n, k in need.items()))
            for n, k in need.items():
                left[n] -= k * times
            plan.append(((length, *rest), times))

    open_: list[tuple[int, tuple[int, ...], int]] = []  # room, lengths, sequences; by room
    for length in range(capacity - 1, 0, -1):
        n = int(left[length])
        while n and (at := bisect_left(open_, (length,))) < len(open_):
            room, lengths, sequences = open_.pop(at)
            used = min(n, sequences)
            n -= used
            insort(open_, (room - length, (*lengths, length), used))
            if sequences > used:
                insort(open_, (room, lengths, sequences - used))
        each = capacity // length
        for lengths, sequences in (((length,) * each, n // each), ((length,) * (n % each), int(n % each > 0))):
            if sequences:
                insort(open_, (capacity - sum(lengths), lengths, sequences))
    return plan + [(lengths, sequences) for _, lengths, sequences in open_]


class Places:
    """Where the n-th piece of a length goes, for a plan of sequences."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        taken: Counter[int] = Counter()
        rows, first = [], 0
        for lengths, sequences in plan:
            offset = 0
            for length in lengths:
                rows.append((length, taken[length], first, offset))
                taken[length] += sequences
                offset += length
            first += sequences
        self.lengths, self.numbers, self.sequences, self.offsets = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        self.keys = self.lengths << 48 | self.numbers

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, length.astype(np.int64) << 48 | number, side="right") - 1
        return self.sequences[at] + number - self.numbers[at], self.offsets[at]


def numbered_by_length(pieces: DataFrame, groups: int = NUMBERING_GROUPS) -> DataFrame:
    """Add ``number``, from 0 without gaps among the pieces of equal ``length``.

    Pieces of a length are spread over groups, numbered within each, and moved up by the
    sizes of the groups before, so a length that most pieces have is no task's burden.
    """
    spread = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy("length", "group").agg(F.count("*").alias("n"))
    starts = stored(sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "group-starts")
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    return (spread.join(starts, ["length", "group"])
            .withColumn("number", F.row_number().over(within) - 1 + F.col("before")).drop("group", "before"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (``doc_id``, ``piece``, ``length`` from 1 to ``capacity``) a place.

    Returns the pieces with ``sequence_id`` and ``offset``, which fill each sequence from 0
    without gaps. ``pieces`` is read more than once, so pass a stored table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row a length
    places = Places(plan_sequences(counts, capacity))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = places.find(rows["length"].to_numpy(), rows.pop("number").to_numpy())
            yield rows.assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    return numbered_by_length(pieces).select(*pieces.columns, "number").mapInPandas(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as token ids with an end id, those over ``capacity`` cut into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``ids``, little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                ids = encode(text or "") + end
                out += [(doc_id, k, k * capacity, min(capacity, len(ids) // 4 - k * capacity), ids[4 * k * capacity:4 * (k + 1) * capacity])
                        for k in range(-(-len(ids) // (4 * capacity)))]
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens; one row per piece.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns the columns of
    ``token_pieces`` with the CRC-32 of the ids in their place, and ``sequence_id`` and
    ``offset``. A null or empty text is a piece of one end id. Repeated rows are packed
    as often as they occur, and rows without a doc_id like others. An empty table gives
    an empty result.
    """
    pieces = token_pieces(docs, tokenizer, capacity).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return pack(stored(pieces, "pieces"), capacity)


def training_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, end to end: ``sequence_id``, ``ids``.

    ``pieces`` are those of ``token_pieces``, whose doc_id and piece identify a row. A
    sequence gathers at most ``capacity`` ids, so no group is large.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    rows = pieces.join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    ids = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return rows.groupBy("sequence_id").agg(ids.alias("ids"))


def document_sequences(spark, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return packed_documents(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_folder))

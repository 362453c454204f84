"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint sums up its word shingles, and documents that differ in
few words have fingerprints that differ in few bits. The bits are cut into blocks. Two
fingerprints with at most ``max_bits`` differing bits leave all but ``max_bits`` blocks
untouched, so a join on every choice of that many blocks finds each close pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.components import group_heads
from hotelpulse.llm.storage import keep_documents, row_key, stored, table

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
SLICE_BYTES = 1 << 20


def word_slices(text: bytes, slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, some at a time, so that a huge text needs little memory."""
    start = 0
    while start < len(text):
        end = start + slice_bytes
        while end < len(text) and not text[end:end + 1].isspace():
            end += 1
        yield text[start:end].split()
        start = end


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text; a text shorter than a shingle counts as one, no words give 0."""
    hashed = partial(xxhash.xxh64_intdigest, seed=42)
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_slices((text or "").encode().lower()):
        words = tail + words
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        hashes = np.fromiter(map(hashed, map(b" ".join, shingles)), "<u8")
        if len(hashes):
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        tail = words[max(0, len(words) - shingle_words + 1):]
    if not total:
        return hashed(b" ".join(tail)) if tail else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` (a signed 64-bit integer) of each row."""

    def of_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in rows.pop("text")], np.uint64)
            yield rows.assign(fingerprint=prints.view(np.int64))

    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "text")
    return rows.mapInPandas(of_batches, "doc_id bigint, row_key bigint, fingerprint bigint")


def block_keys(print_: Column, max_bits: int, blocks: int) -> Column:
    """A key for each choice of ``blocks - max_bits`` blocks: the choice and the bits in it."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for choice in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in choice)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(len(keys)).cast("short").alias("choice"), print_.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values with at most ``max_bits`` differing bits.

    A pair may come back once for each key it shares. More blocks give more, rarer keys.
    """
    keyed = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), max_bits, blocks)).alias("key"))
    one, other = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return one.join(other, (one["key"] == other["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    blocks: int = BLOCKS) -> DataFrame:
    """Group documents that chains of close fingerprints connect.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input row:
    ``doc_id``, ``fingerprint``, ``component_id`` (smallest doc_id of the group; null if
    no row of it has one), ``kept`` (true for one row of each group) and ``row_key``.
    Documents of one fingerprint count once in the search, so a mass of copies costs no
    more than one text. Null texts count as empty, and all texts without a word share the
    fingerprint 0. Repeated rows fall in one group. An empty table gives an empty result.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    distinct = stored(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    nodes = distinct.withColumnRenamed("fingerprint", "node")
    groups = group_heads(nodes, close_pairs(distinct, max_bits, blocks)).withColumnRenamed("node", "fingerprint")
    return rows.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", F.col("head.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("row_key") == F.col("head.row_key"))).alias("kept"), "row_key")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each group of near-duplicates, all columns as they were."""
    return keep_documents(docs, near_duplicates(docs, shingle_words, max_bits).filter("kept"))


def document_groups(spark, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near-duplicates."""
    groups = near_duplicates(table(spark, tables_dir, "documents")).drop("row_key")
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

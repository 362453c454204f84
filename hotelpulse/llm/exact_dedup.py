"""Exact de-duplication by naming blocks of text with integers.

A text is cut into fixed-size blocks. The distinct blocks of the whole corpus are
sorted and numbered, so that two blocks have the same number only if they are the
same text. Then adjacent numbers are paired and the distinct pairs numbered in the
same way, again and again, until one number is left for each document. Equal numbers
mean equal texts without any trust in a hash.

Whole texts move through one shuffle, for the numbering of blocks, and each task
sends a repeated block only once. Everything later moves a few integers a block.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.storage import keep_documents, row_key, stored, table

BLOCK_CHARS = 4096


def normal_text(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def text_blocks(text: Column, block_chars: int) -> Column:
    """The text in pieces of ``block_chars`` characters; one empty piece for an empty text."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(pieces)


def content_key(block: Column, seed: int) -> Column:
    """128 bits that stand for a block on its way to its number."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(block, F.lit(seed)).alias("b"))


def numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Sort the rows and give each an integer ``name`` that no other row has."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def name_blocks(docs: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """The documents with their blocks' keys, and the number of every distinct block.

    The numbers are given to the sorted texts themselves. Documents then find them by
    content key, which is only safe if no two texts share a key: that is checked, and
    another seed taken in the case that they do.
    """
    blocks = text_blocks(normal_text(F.col("text")), block_chars)
    for seed in count(1):
        pieces = docs.select(F.explode(blocks).alias("block"))
        names = stored(numbered(pieces.select(content_key(F.col("block"), seed).alias("key"), "block").distinct(), ["block"])
                       .select("key", "name"), "block-names")
        if names.groupBy("key").count().filter("count > 1").isEmpty():
            break
    keyed = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
        F.sha2(normal_text(F.col("text")), 256).alias("text_sha256"),
        F.transform(blocks, lambda b: content_key(b, seed)).alias("keys"))
    return stored(keyed, "block-keys"), names


def text_identities(keyed: DataFrame, names: DataFrame) -> DataFrame:
    """One row per document: ``row`` and ``level``, ``name``, equal exactly for equal texts."""
    left = keyed.select("row", F.size("keys").alias("left"), F.posexplode("keys").alias("pos", "key"))
    current = stored(left.join(names, "key").select("row", "left", "pos", "name"), "names")
    done = []
    for level in count():
        done.append(current.filter("left = 1").select("row", F.lit(level).alias("level"), "name"))
        more = current.filter("left > 1")
        if more.isEmpty():
            break
        even = F.col("pos") % 2 == 0
        pairs = stored(more.groupBy("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("pos") / 2).alias("pos"))
                       .agg(F.max(F.when(even, F.col("name"))).alias("first"),
                            # the last block of an odd number has no neighbour
                            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second")), "pairs")
        names = stored(numbered(pairs.select("first", "second").distinct(), ["first", "second"]), "pair-names")
        current = stored(pairs.join(names, ["first", "second"]).select("row", "left", "pos", "name"), "names")
    identities = done[0]
    for part in done[1:]:
        identities = identities.unionByName(part)
    return identities


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents whose texts are equal up to the length and kind of white space.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row per input
    row: ``doc_id``, ``keep_id`` (smallest doc_id of the group), ``group_size``,
    ``kept`` (true for one row of each group), ``text_sha256`` of the normalised text
    and ``row_key``. Null texts count as empty, and all empty texts form one group.
    Rows without a doc_id take part; one is kept only if its whole group has none. Of
    repeated rows one is kept. An empty table gives an empty result.
    """
    keyed, names = name_blocks(docs.select("doc_id", "text"), block_chars)
    rows = stored(keyed.drop("keys").join(text_identities(keyed, names), "row"), "identities")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = stored(rows.groupBy("level", "name").agg(F.count("*").alias("group_size"), first.alias("first")), "text-groups")
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256", "row_key")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns as they were."""
    return keep_documents(docs, exact_duplicates(docs).filter("kept"))


def document_copies(spark, tables_dir: str) -> DataFrame:
    """Every document with the one that stands for all of equal text."""
    return exact_duplicates(table(spark, tables_dir, "documents")).drop("row_key")

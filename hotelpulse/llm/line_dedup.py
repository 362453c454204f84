"""Removal of lines that many sites share, such as licence notes, menus and footers.

How many sites a line is on is estimated with one mergeable sketch per line, so a line
that everybody has costs each task one small entry. Only lines whose estimate is too close
to the threshold to trust are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.storage import row_key, stored, table

MIN_SITES = 5
#: Sketches have 2 to this power registers; their error is far below ``DOUBT`` for it.
SKETCH_BITS = 10
DOUBT = 0.15
#: All characters that are white space.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_rows(docs: DataFrame) -> DataFrame:
    """A row for each line that isn't blank; ``line`` is 128 bits that stand for its text."""
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("row_key"), F.xxhash64("source").alias("site"),
                       F.posexplode(text_lines(F.col("text"))).alias("pos", "content"))
    trimmed = F.btrim("content", F.lit(BLANKS))
    return rows.filter(trimmed != "").select(
        "doc_id", "row_key", "site", "pos", F.struct(F.xxhash64(trimmed).alias("a"), F.xxhash64(F.lit(1), trimmed).alias("b")).alias("line"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines on at least ``min_sites`` distinct sites, with their first occurrence."""
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "pos"))
    spread = lines.groupBy("line").agg(sites.alias("sites"), first.alias("first"))
    likely = stored(spread.filter(F.col("sites") >= min_sites * (1 - DOUBT)), "shared-lines")
    sure = F.col("sites") > min_sites * (1 + DOUBT)
    doubtful = likely.filter(~sure).select("line")
    exact = lines.join(doubtful, "line", "left_semi").select("line", "site").distinct().groupBy("line").count()
    confirmed = stored(exact.filter(F.col("count") >= min_sites).select("line"), "confirmed-lines")
    return likely.filter(sure).unionByName(likely.join(confirmed, "line", "left_semi")).select("line", "first")


def without(lines: Column, removed: Column) -> Column:
    """An array without the elements at the ascending positions ``removed``."""
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda p: p + 1))
    ends = F.concat(removed, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def drop_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Remove lines found on ``min_sites`` or more distinct sources, but for their first occurrence.

    The first occurrence is that in the smallest doc_id, so nothing disappears from the
    corpus, and one of many mirrored pages stays whole. Lines are compared without white
    space at their ends; lines of white space alone stay, so paragraphs stay apart.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns ``doc_id``,
    ``text`` (null stays null), ``n_lines`` before and ``n_removed``, a row per input row. A
    null source is a site of its own, and repeated rows are treated alike. An empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text", "source")
    lines = line_rows(docs)
    shared = stored(shared_lines(lines, min_sites), "boilerplate")
    here = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "pos")
    surplus = lines.join(shared, "line").filter(~here.eqNullSafe(F.col("first")))
    removed = stored(surplus.groupBy(F.col("doc_id").alias("id"), F.col("row_key").alias("key"))
                     .agg(F.sort_array(F.collect_set("pos")).alias("removed")), "removed-lines")
    keyed = docs.withColumn("key", row_key(F.col("doc_id"), F.col("text")))
    joined = keyed.join(removed, (keyed["key"] == removed["key"]) & keyed["doc_id"].eqNullSafe(removed["id"]), "left")
    kept = F.array_join(without(text_lines(F.col("text")), F.col("removed")), "\n")
    return joined.select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"),
                         F.size(text_lines(F.col("text"))).alias("n_lines"),
                         F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def documents_without_boilerplate(spark, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return drop_shared_lines(table(spark, tables_dir, "documents"))

"""Written intermediate tables and row selection shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return the written table.

    This ends the lineage: later steps read the files instead of repeating the work,
    generated numbers stay as they were first written, and adaptive execution knows
    the table's size and can split its skewed joins.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart that share a doc_id (or have none) but not their text."""
    return F.xxhash64(doc_id, text)


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc_id`` and ``row_key``, each once.

    Fully repeated rows share both values, so one of them stays. The columns of
    ``docs`` come back unchanged, whatever they are called.
    """
    names = docs.columns
    wrapped = docs.select(
        F.struct(*[docs[f"`{n}`"] for n in names]).alias("row"),
        F.coalesce(docs["doc_id"], F.lit(0)).cast("long").alias("id"),
        row_key(docs["doc_id"], docs["text"]).alias("key"))
    chosen = kept.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"), F.col("row_key").alias("key"))
    found = wrapped.join(chosen, ["id", "key"], "left_semi").dropDuplicates(["id", "key"])
    return found.select(*[F.col("row").getField(n).alias(n) for n in names])

"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotelpulse.llm.exact_dedup import without_exact_duplicates
from hotelpulse.llm.mixing import mix_sources
from hotelpulse.llm.packing import packed_documents
from hotelpulse.llm.simhash import without_near_duplicates
from hotelpulse.llm.storage import stored, table
from hotelpulse.llm.tokens import tokenizer_path
from hotelpulse.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't find toxic."""
    return without_toxic(docs, table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of documents with equal text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of documents with close fingerprints."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources are heard beside large ones."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packed_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_copies), ("near dedup", drop_near_copies), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents through all stages; each one's result is written before the next starts."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

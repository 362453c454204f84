"""The landing directory as an unbounded table of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotelpulse.schema import DECLARED_SCHEMA


def read_landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                        nested: bool = False) -> DataFrame:
    """Stream every Parquet file already in, and later arriving in, ``landing``.

    The declared schema is applied, never inferred: columns match by name
    ignoring case, missing ones are NULL, undeclared ones are dropped. Each file
    is taken once; the checkpoint of the query that consumes this stream records
    which files were processed. ``max_files_per_trigger`` bounds a micro-batch.
    With ``nested``, files in folders below ``landing`` count too.
    The directory must exist before the stream is declared.
    """
    reader = spark.readStream.schema(DECLARED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if nested:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(landing)

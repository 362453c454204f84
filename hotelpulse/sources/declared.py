"""Reading files of any producer under the declared schema, and reporting drift."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from hotelpulse.schema import DECLARED_SCHEMA


class ContradictingType(TypeError):
    """A file stores a declared column with another type."""


def read_declared(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files under the declared 17-column schema, never inferring it.

    Columns match by name ignoring case (``geohash`` fills ``geoHash``), declared
    columns a file lacks come back NULL and undeclared ones are dropped. A stored type
    that differs from the declared one fails the read, also where Spark could convert it.
    Tasks look at every file's footer first, through Hadoop like all reads.
    """
    declared = {f.name.lower(): f.dataType for f in DECLARED_SCHEMA.fields}
    for path in paths:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Exception as error:  # files of one dataset that contradict each other
            if "CANNOT_MERGE" not in str(error):
                raise
            raise ContradictingType(f"files in {path} store a column with different types: {error}") from error
        for field in stored.fields:
            if field.dataType != declared.get(field.name.lower(), field.dataType):
                raise ContradictingType(f"{field.name} is stored as {field.dataType.simpleString()} and declared as "
                                        f"{declared[field.name.lower()].simpleString()} in {path}")
    return spark.read.schema(DECLARED_SCHEMA).parquet(*paths)


DRIFT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("stored_type", T.StringType()),
    ]
)


def drift_issues(source_table: str, stored: T.StructType,
                 declared: T.StructType = DECLARED_SCHEMA) -> list[tuple]:
    """Differences between a stored schema and the declared one.

    'missing': a declared column absent under any casing; 'case': a stored column that
    matches one only when case is ignored; 'type': one that matches, case ignored, but has
    another type; 'extra': one that matches none. A column can differ in case and type.
    Column order is not a difference.
    """
    wanted = {f.name.lower(): f for f in declared.fields}
    issues: list[tuple] = []
    for have in stored.fields:
        want = wanted.get(have.name.lower())
        if want is None:
            issues.append((source_table, have.name, "extra", None, have.dataType.simpleString()))
            continue
        types = want.dataType.simpleString(), have.dataType.simpleString()
        if have.name != want.name:
            issues.append((source_table, have.name, "case", *types))
        if have.dataType != want.dataType:
            issues.append((source_table, have.name, "type", *types))
    stored_names = {f.name.lower() for f in stored.fields}
    return issues + [(source_table, f.name, "missing", f.dataType.simpleString(), None)
                     for name, f in wanted.items() if name not in stored_names]


def stored_schema(uri: str, store: FileSystem | None = None) -> T.StructType:
    """The schema in a Parquet file's footer. ``store`` opens the path behind the URI's scheme."""
    if store:
        path = uri.split("://")[-1].removeprefix("file:")
    else:
        store, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with store.open_input_file(path) as file:
        fields = [f for f in pq.read_schema(file) if not f.name.startswith("__index")]
    return from_arrow_schema(pa.schema(fields))


def schema_drift_report(spark: SparkSession, tables: dict[str, str], store: FileSystem | None = None) -> DataFrame:
    """One row per difference between the declared schema and any file of each named dataset.

    Tasks read the footers, and nothing else of the files. Spark can't show each file's own
    schema, so pyarrow opens them. Pass the ``store`` that your deployment needs where the
    URI alone isn't enough, say for credentials that only Hadoop knows.
    """
    def differences(name: str):
        def of_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for files in batches:
                found = {issue for uri in files["path"] for issue in drift_issues(name, stored_schema(uri, store))}
                yield pd.DataFrame(sorted(found, key=str), columns=DRIFT_REPORT_SCHEMA.names)
        return of_batches

    found = spark.createDataFrame([], DRIFT_REPORT_SCHEMA)
    for name, path in tables.items():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
        found = found.unionByName(files.mapInPandas(differences(name), DRIFT_REPORT_SCHEMA))
    return found.distinct()

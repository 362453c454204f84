"""Token-id files: a corpus as compressed blocks of ids in the order of its documents.

A file row holds some blocks in a row together with the documents that end in them, so a
reader can start at any file. Spark writes and commits the files; their blocks are those of
``id_coder``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.id_coder import BLOCK_IDS, LANES, decode_blocks, encode_blocks
from hotelpulse.llm.storage import stored, table
from hotelpulse.llm.tokens import encoder, tokenizer_path
from hotelpulse.session import new_work_dir

END_ID = 0
#: ``part`` and ``run`` order the rows; ``lengths`` counts each document's ids, which may begin in an earlier row.
FILE_SCHEMA = "part int, run int, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``), each with an end id, by ascending doc_id."""

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = encoder(tokenizer).encode_all, end_id.to_bytes(4, "little")
        part, run, held, doc_ids, lengths = TaskContext.get().partitionId(), 0, bytearray(), [], []

        def row(size: int) -> pd.DataFrame:
            ids = np.frombuffer(bytes(held[:size]), "<u4")
            blocks = encode_blocks([ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)])
            return pd.DataFrame({"part": [part], "run": [run], "doc_ids": [doc_ids], "lengths": [lengths], "blocks": [blocks]})

        full = 4 * BLOCK_IDS * LANES
        for rows in batches:
            for doc_id, ids in zip(rows["doc_id"].astype("Int64"), ids_of(text or "" for text in rows["text"])):
                ids += end
                held += ids
                while len(held) > full:  # the document ends in a later row
                    yield row(full)
                    del held[:full]
                    run, doc_ids, lengths = run + 1, [], []
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                lengths.append(len(ids) // 4)
        if held:
            yield row(len(held))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(encode, FILE_SCHEMA).write.parquet(path)


def read_ids(spark, path: str) -> DataFrame:
    """The documents of the files at ``path``: ``doc_id``, ``start`` (ids before it) and ``ids``.

    Ids are little-endian unsigned 32-bit integers. A damaged block fails the read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, part, start = bytearray(), None, 0
        for rows in batches:
            for row in rows.itertuples():
                if row.part != part:
                    held, part, start = bytearray(), row.part, 0
                held += b"".join(b.tobytes() for b in decode_blocks(list(row.blocks)))
                found, at = [], 0
                for doc_id, length in zip(row.doc_ids, row.lengths):
                    found.append((part, None if pd.isna(doc_id) else int(doc_id), start, bytes(held[at:at + 4 * int(length)])))
                    at, start = at + 4 * int(length), start + int(length)
                del held[:at]
                yield pd.DataFrame(found, columns=["part", "doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    documents = (files.repartition("part").sortWithinPartitions("part", "run")
                 .mapInPandas(decode, "part int, doc_id bigint, start bigint, ids binary"))
    # one row for each part, so the window is short
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # written, so that Spark knows how small it is and needn't move the ids to join it
    offsets = stored(sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")), "part-offsets")
    return documents.join(offsets, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def stored_ids(docs: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write the ids of ``docs`` to ``path`` and return what the files hold of each document.

    Returns ``doc_id``, ``start``, ``n_tokens`` with the end id, and ``ids_crc32``. A null text
    counts as empty, rows without a doc_id come first, and repeated rows are written as often
    as they occur. An empty table gives an empty result.
    """
    write_ids(docs, path, tokenizer)
    return read_ids(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_ids(spark, tables_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents written as token-id files below the shared checkpoint folder and read back."""
    return stored_ids(table(spark, tables_dir, "documents"), new_work_dir(spark, "ids"), tokenizer_path("byte_bpe_50k.json", tokenizer_folder))

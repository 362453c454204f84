"""WARC archives: writing captures of web pages and assembling them again.

A capture is a transaction of several records. The response holds the page; the request
and the metadata name it as concurrent. Pages whose payload was captured before are
written as revisits, which refer to the response that has it.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.storage import stored, table
from hotelpulse.session import new_work_dir

RECORDS_PER_FILE = 10_000
BATCH_BYTES = 16 << 20
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
                 "http_head string, payload binary, payload_bytes bigint, payload_digest string")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC digests are written."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: str, record_id: Column, block: Column, content_type: str, **headers: Column) -> Column:
    """One WARC record without the blank lines that end it; headers that are null are left out."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(f"Content-Type: {content_type}")]
    lines += [F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", *lines, length), F.lit("\r\n\r\n"), block)


def numbered(pages: DataFrame) -> DataFrame:
    """The pages with their ``payload``, its ``digest`` and a number for each ``row``.

    They are written, so that a row keeps its number however often it is read.
    """
    payload = F.coalesce("html", F.lit(""))
    return stored(pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"),
                               F.octet_length(payload).alias("bytes"), F.monotonically_increasing_id().alias("row")), "numbered-pages")


def first_captures(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Of each payload that occurs more than once, the digest and the record of the first page's response."""
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "row", record_id("response").alias("record")))
    return stored(rows.filter(F.col("bytes") >= min_bytes).groupBy(F.col("digest").alias("of")).agg(F.count("*").alias("n"), first.alias("first"))
                  .filter("n > 1").select("of", F.col("first.record").alias("original")), "first-captures")


def record_id(kind: str) -> Column:
    """The name of a numbered row's record, made from what it holds, so that a repeated task writes the same one."""
    held = F.concat_ws(" ", F.lit(kind), "row", F.col("page_id").cast("string"), "digest", "url")
    return F.concat(F.lit("<urn:sha1:"), F.sha1(held), F.lit(">"))


def write_warc(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzip-compressed WARC files below ``path``.

    Each row becomes a request, a response or revisit, and a metadata record that keeps
    its page_id. Payloads of at least ``min_bytes`` are written once, with the smallest
    page_id that has them. A null html is an empty payload.
    """
    rows = numbered(pages)
    known = rows.join(first_captures(rows, min_bytes), F.col("digest") == F.col("of"), "left")
    payload, me = F.col("payload"), record_id("response")
    uri = F.regexp_replace("url", "\\s", "%20")
    common = {"WARC_Target_URI": uri}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    whole = record("response", me, F.concat(http, payload), "application/http;msgtype=response", WARC_Payload_Digest=digest, **common)
    again = record("revisit", me, http, "application/http;msgtype=response", WARC_Payload_Digest=digest,
                   WARC_Refers_To=F.col("original"), WARC_Profile=F.lit(REVISIT_PROFILE), **common)
    host = F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    asked = record("request", record_id("request"), host, "application/http;msgtype=request", WARC_Concurrent_To=me, **common)
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    about = record("metadata", record_id("metadata"), fields, "application/warc-fields", WARC_Concurrent_To=me, **common)
    response = F.when(F.col("original").isNull() | (F.col("original") == me), whole).otherwise(again)
    # a text file whose lines end with two line breaks is a WARC file
    (known.select(F.explode(F.array(asked, response, about)).alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one WARC stream in the columns of RECORD_SCHEMA."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers, concurrent = {}, []
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":  # the one header that may occur again
                concurrent.append(value.strip())
        block = stream.read(int(headers["content-length"]))
        kind, head = headers["warc-type"], b""
        if "http" in headers.get("content-type", ""):
            head, _, block = block.partition(b"\r\n\r\n")
        digest = b32encode(sha1(block).digest()).decode()
        if kind == "response" and headers.get("warc-payload-digest", f"sha1:{digest}") != f"sha1:{digest}":
            raise ValueError(f"payload of {headers['warc-record-id']} differs from its digest")
        yield (headers["warc-record-id"], kind, headers.get("warc-target-uri"), concurrent,
               headers.get("warc-refers-to"), head.decode(errors="replace"), block, len(block), digest)


def read_warc(spark, path: str) -> DataFrame:
    """A row per record of the WARC files below ``path``, with the columns of RECORD_SCHEMA."""
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                rows, size = [], 0
                for row in parse_records(gzip.open(io.BytesIO(content))):
                    rows.append(row)
                    size += row[7]
                    if size > BATCH_BYTES or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``response``, and arrays of its ``requests`` and ``metadata``.

    Records belong together if either names the other as concurrent, directly or through
    one record between them. Both arrays may be empty. Records written twice count once.
    """
    records = records.dropDuplicates(["record_id"])
    answers = F.col("record_type").isin("response", "revisit")
    nested = F.struct("record_id", "record_type", "target_uri", "refers_to", "http_head", "payload", "payload_bytes", "payload_digest")
    response = records.filter(answers).select(F.col("record_id").alias("capture"), nested.alias("response"))
    links = records.select(answers.alias("answers"), "record_id", F.explode("concurrent_to").alias("other"))
    # a record may name its response, be named by it, or share a link with one that does either
    naming = links.filter("not answers").select("record_id", F.col("other").alias("capture"))
    named = links.filter("answers").select(F.col("other").alias("record_id"), F.col("record_id").alias("capture"))
    linked = naming.union(naming.select("capture", "record_id")).toDF("record_id", "between")
    owned = naming.union(named).withColumnRenamed("record_id", "between")
    back = named.union(linked.join(owned, "between").select("record_id", "capture"))
    about = records.filter(F.col("record_type").isin("request", "metadata")).select(
        "record_id", "record_type", "concurrent_to", "http_head", F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")).alias("fields"))
    member = F.struct("record_type", "record_id", "http_head", "fields").alias("member")
    members = about.select(F.explode("concurrent_to").alias("capture"), member).union(about.join(back, "record_id").select("capture", member))
    grouped = members.groupBy("capture").agg(F.sort_array(F.collect_set("member")).alias("members"))

    def of(kind: str, *fields: str) -> Column:
        chosen = F.filter(F.coalesce("members", F.array()), lambda m: m["record_type"] == kind)
        return F.transform(chosen, lambda m: F.struct(*[m[f].alias(f) for f in fields]))

    return response.join(grouped, "capture", "left").select(
        "response", of("request", "record_id", "http_head").alias("requests"), of("metadata", "record_id", "fields").alias("metadata"))


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to WARC files at ``path`` and return what the files say of each page.

    Returns a row per input row: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the
    whole payload, ``record_type`` and, for revisits, ``refers_to``, the page_id of the
    response. Repeated rows are captures of their own. An empty table gives an empty result.
    """
    write_warc(pages, path)
    page_id = F.regexp_extract(F.get("metadata", F.lit(0))["fields"], "page-id: (-?\\d+)", 1)
    # the pages themselves aren't needed any more, and what is left is read once
    slim = F.when(F.col("record_type") == "metadata", F.col("payload"))
    records = stored(read_warc(pages.sparkSession, path).withColumn("payload", slim), "records")
    found = stored(captures(records).select(
        F.when(page_id != "", page_id.cast("bigint")).alias("page_id"), F.col("response.record_id").alias("record"),
        F.col("response.record_type").alias("record_type"), F.col("response.refers_to").alias("original"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest")), "captures")
    full = found.filter("record_type = 'response'").select(
        F.col("record").alias("original"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    return found.join(full, "original", "left").select(
        "page_id", F.coalesce("bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def page_archives(spark, tables_dir: str) -> DataFrame:
    """All pages written to WARC files below the shared checkpoint folder and read back."""
    return archived_pages(table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))

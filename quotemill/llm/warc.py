"""Write web pages to WARC archives and read archives into a DataFrame.

Each task writes one archive, and each archive is read sequentially by one task. Duplicate payloads are detected
by grouping on their digest, and pages with a unique payload are written without being shuffled.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha1,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.bloom import bloom_filter_join
from quotemill.llm.buffers import CHUNK_BYTES, chunks
from quotemill.llm.corpus import save_checkpoint
from quotemill.llm.shards import list_shards, new_shard, open_shard, prepare_folder
from quotemill.llm.warc_format import (
    Record,
    build_compressed_record,
    build_header,
    format_digest,
    read_records,
)
from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

SUFFIX = ".warc.gz"
# WARC profile URI for a revisit whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    name = f"{_target_uri(page['url'])} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    digest = format_digest(page["digest"])
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["text"]),
        },
    )
    if not original:
        return build_compressed_record(fields, http_header + page["text"])
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return build_compressed_record(fields, http_header)


def _with_originals(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Add each page's payload `digest` and, for duplicates, the `original` page they refer to."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("text"),
        unhex(sha1(payload)).alias("digest"),
    )
    originals = save_checkpoint(
        pages.where(length("text") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("page_id").alias("unnamed"), "page_id", "url")).alias(
                "original"
            ),
            count("*"),
        )
        .where(col("count(1)") > 1)
        .select("digest", "original")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    joined = bloom_filter_join(pages, originals, ["digest"], "left")
    return joined.withColumn("original", when(is_revisit, col("original")))


def write_archives(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`. Returns `file`, `records` and `bytes`.

    Identical payloads of at least `least_revisit_bytes` are deduplicated: the page with the smallest id is written
    as a response record and the rest as revisit records. All rows sharing that id are responses; null ids sort
    last. Null HTML becomes an empty payload and a null URL becomes `about:blank`. Ids are stored in the `Page-ID`
    and `Refers-To-Page-ID` fields. One archive is written per non-empty partition.
    """
    prepare_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            _build_page_record(page, date)
            for chunk in chunks(batches)
            for page in chunk.to_pylist()
        )
        if (first_member := next(gzip_members, None)) is None:
            return
        with new_shard(folder, SUFFIX) as (file_name, stream):
            for n_records, member in enumerate(chain([first_member], gzip_members), 1):
                stream.write(member)
            file_size = stream.tell()
        yield pa.record_batch(
            {"file": [file_name], "records": [n_records], "bytes": [file_size]}
        )

    prepared = _with_originals(pages, least_revisit_bytes)
    return save_checkpoint(
        prepared.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def _iter_record_batches(
    path: str, records: Iterable[Record]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        record_type = record.fields.get("warc-type")
        url = record.fields.get("warc-target-uri")
        rows.append(
            {"file": path, "record_type": record_type, "url": url, **vars(record)}
        )
        batch_bytes += len(record.payload or b"") + sum(
            map(len, record.fields.values())
        )
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from a folder's `.warc.gz` files, verifying block and payload digests.

    Columns: `file`, `offset`, `record_type`, `url`, `fields`, `http_fields`, `payload` and `error`. Field names
    are lowercased, and the payload is returned as stored. Corrupt data never fails the job: it produces a row
    with `error` set, and reading resumes at the next valid record.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_shard(path) as file:
                yield from _iter_record_batches(path, read_records(file))

    return list_shards(spark, folder, SUFFIX).mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Extract page metadata from records written by `write_archives`. Columns may be null for corrupt records."""
    fields = col("fields")
    content_length = col("http_fields")["content-length"].try_cast("long")
    payload_bytes = when(col("record_type") == "revisit", content_length).otherwise(
        length("payload")
    )
    return records.select(
        fields["page-id"].try_cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        "error",
    )

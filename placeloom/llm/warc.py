"""Write, read and deduplicate WARC archives.

Records are rows with the `RECORDS` schema; extra columns are dropped. A response stores its payload,
while a revisit stores only the payload digest. Only headers, never payloads, are grouped by digest,
using partial aggregation, so even a page that makes up a third of a crawl causes no skew.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom.llm import warc_format
from placeloom.llm.frames import materialize
from placeloom.llm.warc_format import RESPONSE, REVISIT
from placeloom.operators.skew import join_group_summary
from placeloom.runtime.session import writing

RECORDS = (
    "record_id string, record_type string, page_id bigint, url string, date string,"
    " payload_digest string, refers_to_record string, refers_to_url string,"
    " refers_to_date string, http_headers binary, payload binary"
)

_HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 1_000


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record from each row's `page_id`, `url` and `html`, dropping other columns.

    The payload is the UTF-8 encoded HTML, or empty if it is null. A null URL becomes `about:blank`.
    Record ids are derived from the content, so identical rows produce identical records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.sha1(payload).alias("payload_digest"),
        payload.alias("payload"),
    )
    http_headers = F.format_string(_HTTP_HEADERS, F.octet_length("payload"))
    header_columns = {
        "record_id": _record_id("page_id", "url", "date", "payload_digest"),
        "record_type": F.lit(RESPONSE),
        "http_headers": http_headers.cast("binary"),
    }
    return captures.withColumns(header_columns).to(StructType.fromDDL(RECORDS))


def deduplicate(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Convert responses with duplicate payloads of at least `min_bytes` into revisit records.

    The response with the largest `page_id` is retained, along with any exact copies of that record.
    Nulls sort lowest and the record id breaks ties. A converted record gets a new id, drops its
    payload and keeps its HTTP headers. Existing revisits are repointed to the retained response.
    """
    records = records.select(StructType.fromDDL(RECORDS).names)
    is_response = F.col("record_type") == RESPONSE
    headers = records.where(
        ~is_response | (F.octet_length("payload") >= min_bytes)
    ).select("record_id", "record_type", "page_id", "url", "date", "payload_digest")
    revisits = (
        _with_originals(materialize(headers, "warc-headers"), "url", "date")
        .where(F.col("record_id") != F.col("original.record_id"))
        .select("record_id", "payload_digest", "original")
        .distinct()
    )
    revisit_columns = {
        "record_id": F.when(is_response, _record_id("record_id")).otherwise(
            F.col("record_id")
        ),
        "record_type": F.lit(REVISIT),
        "refers_to_record": F.col("original.record_id"),
        "refers_to_url": F.col("original.url"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(None),
    }
    is_unchanged = F.col("original").isNull()
    return (
        records.join(
            materialize(revisits, "warc-revisits"),
            ["record_id", "payload_digest"],
            "left",
        )
        .withColumns(
            {
                name: F.when(is_unchanged, F.col(name)).otherwise(revisit_columns[name])
                for name in revisit_columns
            }
        )
        .select(records.columns)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's headers with `payload_bytes` (the full payload size) and `refers_to`.

    Revisits are joined to responses on payload digest, and `refers_to` is the largest matching
    `page_id`. Both columns are null if `records` contains no matching response.
    """
    payload_size = F.octet_length("payload").cast("bigint").alias("size")
    headers = records.select(
        "record_id", "record_type", "page_id", "url", "payload_digest", payload_size
    )
    # Revisits without a digest fall back to their record id, so they stay separate and unmatched.
    join_key = F.coalesce("payload_digest", "record_id", F.lit(""))
    keyed_headers = materialize(headers, "warc-headers").withColumn("key", join_key)
    is_revisit = F.col("record_type") == REVISIT
    return _with_originals(keyed_headers, "size", key="key").select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        "payload_digest",
        F.col("original.size").alias("payload_bytes"),
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
    )


def write_archives(
    records: DataFrame, path: str, archive_bytes: int = 32 * 1024 * 1024
) -> None:
    """Write archives of about `archive_bytes` each to a new directory, one gzip member per record.

    Uses Spark's text writer, so any Spark file system is supported and output from failed tasks is
    never committed. Spark names the files `archive=N/part-*.txt`; WARC readers detect the format
    from the content. An empty DataFrame produces an empty archive.
    """
    members = records.select(StructType.fromDDL(RECORDS).names).mapInArrow(
        partial(_members, archive_bytes), "archive bigint, member binary"
    )
    lines = members.select("archive", F.col("member").cast("string"))
    with writing(records.sparkSession):
        lines.write.partitionBy("archive").text(path, compression="none", lineSep="\0")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from all plain or gzipped files under `path`.

    Each task loads one file at a time. A corrupt file fails the job with its path in the error.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(
        partial(_parse_archive_batches, schema), RECORDS
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID from the column values."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _with_originals(
    headers: DataFrame, *extra_columns: str, key: str = "payload_digest"
) -> DataFrame:
    """Add `original`, a struct of the ids and `extra_columns` of the payload's canonical response."""
    response = F.when(
        F.col("record_type") == RESPONSE,
        F.struct("page_id", "record_id", *extra_columns),
    )
    return join_group_summary(
        headers, key, F.max(response).alias("original"), spread_by="record_id"
    )


def _members(
    archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and strip the trailing zero byte, which the writer's line separator restores.

    A gzip member ends with the high byte of its length. If that is nonzero, append an empty member.
    """
    bytes_written = 0
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            archive_ids, members = [], []
            for record in batch[start : start + _BATCH_ROWS].to_pylist():
                member = warc_format.gzip_member(warc_format.format_record(record))
                if member[-1]:
                    member += warc_format.gzip_member(b"")
                archive_ids.append(bytes_written // archive_bytes)
                members.append(member[:-1])
                bytes_written += len(member)
            yield pa.record_batch({"archive": archive_ids, "member": members})


def _parse_archive_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            records, buffered_bytes = [], 0
            try:
                for record in warc_format.parse_records(
                    memoryview(content.as_buffer())
                ):
                    records.append(record)
                    buffered_bytes += len(record["payload"] or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error
            yield pa.RecordBatch.from_pylist(records, schema)

"""Write pages to WARC archives with payload deduplication, and read archives of any size in parallel.

Tasks open the files through PyArrow, so the folder must be on a file system it can access from every executor.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.llm.frames import limit_arrow_batch_size, with_lookup_columns
from tillwise.llm.warc_records import (
    WarcReader,
    ArchiveMember,
    compress_record,
    format_message,
    parse_message,
)
from tillwise.sources.folders import Folder, materialize

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DAMAGED = "damaged"
MANIFEST = "manifest"
BATCH_BYTES = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "declared_digest": pa.string(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "payload": pa.binary(),
    }
)

_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f<>]")
_PAGE_ID = re.compile(r"-?[0-9]{1,19}")
_STATUS = re.compile(r"HTTP/\S+ ([0-9]{3})")


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    crawled_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to ``path``, which must not exist yet.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest page id gets a response record and the duplicates get revisit records. Rows tied for
    the smallest id are all responses, and null ids sort last. A null URL is written as ``about:blank``, and spaces
    and control characters in URLs are percent-encoded. Other columns are ignored, and empty input produces a folder
    with no archives.

    Each task rolls over to a new file after ``file_bytes``. The manifest is written last and lists only the files
    from task attempts that Spark accepted, so failed or retried tasks never add extra records.
    """
    target = Folder(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already")
    base_uri = target.create().uri
    date = f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            compress_record(*_build_record(date, **page), compression_level)
            for page in _iter_rows(batches)
        )
        for first_member in members:
            name = f"part-{uuid4().hex}.warc.gz"
            file_system, file_path = _resolve_filesystem(f"{base_uri}/{name}")
            with file_system.open_output_stream(
                file_path, compression=None, buffer_size=BATCH_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if (size := file.tell()) >= file_bytes:
                        break
            yield pa.record_batch([[name], [size]], ["name", "size"])

    limit_arrow_batch_size(pages.sparkSession)
    files = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string, size bigint"
    )
    (target / MANIFEST).publish(lambda staging: files.write.parquet(staging.path))


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read a ``write_warc`` output folder, or any ``.warc.gz`` files at ``path``, into ``RECORD_SCHEMA`` rows.

    Each task scans a split of ``split_bytes`` for the gzip magic bytes, validates candidates by decoding them, and
    reads the records that start within its split. Records must be compressed individually, as is standard.

    The ``payload`` is the raw body for HTTP records and the whole content block for all other records.
    A byte range with no valid record produces one row of type ``damaged``, and reading resumes after it.
    """
    folder = Folder(spark, path)
    if (folder / MANIFEST).exists():
        listing = spark.read.parquet((folder / MANIFEST).path)
        files = listing.select(
            F.concat(F.lit(f"{folder.uri}/"), "name").alias("file"), "size"
        )
    else:
        listing = spark.read.load(
            path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        files = listing.select(
            F.col("path").alias("file"), F.col("length").alias("size")
        )
    split_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = files.where(F.col("size") > 0).select(
        "file", F.explode(split_offsets).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in _iter_rows(batches):
            file_system, file_path = _resolve_filesystem(split["file"])
            with file_system.open_input_file(file_path) as file:
                members = WarcReader(file).members(
                    split["start"], split["start"] + split_bytes
                )
                yield from _to_record_batches(split["file"], members)

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, and add that response's page id as ``refers_to``.

    An existing ``refers_to`` column is replaced. Unmatched revisits get nulls. If several responses share a record
    id, the first in sort order is used. ``records`` is materialized, so drop unneeded columns beforehand.
    """
    records, columns = materialize(records), list(columns)
    is_revisit = F.col("record_type") == "revisit"
    ref_ids = materialize(
        records.where(is_revisit).select("refers_to_record").distinct()
    )
    responses = with_lookup_columns(
        records.where(F.col("record_type") == "response"),
        F.col("record_id"),
        ref_ids,
        "inner",
    )
    originals = materialize(
        responses.groupBy("record_id").agg(
            F.min(F.struct("page_id", *columns)).alias("refers_to")
        )
    )
    joined = with_lookup_columns(
        records, F.when(is_revisit, F.col("refers_to_record")), originals
    )
    resolved = {
        column: F.when(is_revisit, F.col("refers_to")[column]).otherwise(F.col(column))
        for column in columns
    }
    return joined.withColumns({**resolved, "refers_to": F.col("refers_to.page_id")})


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload``, its ``digest`` and, for revisits, the ``original`` page's id and URL."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    hashed = pages.select(F.col("page_id").cast("bigint"), "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    first = F.min(
        F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    ).alias("original")
    by_digest = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = materialize(
        by_digest.agg(first, F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
        .drop("rows")
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    return with_lookup_columns(hashed, F.col("digest"), originals).withColumn(
        "original", original
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a URI. Hadoop leaves paths unescaped, so PyArrow parses only the root."""
    root, path = re.fullmatch(r"([^:/]+:(?://[^/]*)?/)(.*)", uri, re.DOTALL).groups()
    file_system, base = pyarrow.fs.FileSystem.from_uri(root.replace("s3a://", "s3://"))
    return file_system, f"{base.rstrip('/')}/{path}"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return headers, format_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _to_record_batches(
    file: str, members: Iterator[ArchiveMember]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for member in members:
        location = {
            "file": file,
            "offset": member.offset,
            "stored_bytes": member.end - member.offset,
        }
        rows.append(location | _parse_record_fields(member))
        buffered_bytes += len(member.block) + 1024
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_record_fields(member: ArchiveMember) -> dict:
    if member.headers is None:
        return {"record_type": DAMAGED}
    headers = member.headers
    status = None
    payload_headers = member.headers
    payload = member.block
    if headers.get("content-type", "").startswith("application/http"):
        start_line, payload_headers, payload = parse_message(member.block)
        status = _STATUS.match(start_line)
    page_id = _PAGE_ID.fullmatch(headers.get("page-id", ""))
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "page_id": (
            int(page_id[0]) if page_id and -(2**63) <= int(page_id[0]) < 2**63 else None
        ),
        "declared_digest": headers.get("warc-payload-digest"),
        "http_status": int(status[1]) if status else None,
        "content_type": payload_headers.get("content-type"),
        "payload": payload,
    }

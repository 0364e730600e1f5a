"""Tests for writing WARC archives and reading them by byte range. Pages and file corruption are synthetic."""

import gzip
import hashlib
import random
import shutil
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import query_corpus, prose, stored, table, write_corpus
from tests.support import assert_same_rows, collect_sorted_tuples
from tillwise.llm import queries, queries_sql
from tillwise.llm.warc import read_warc, resolve_revisits, write_warc
from tillwise.llm.warc_records import GZIP_MAGIC, WarcReader, compress_record


def record(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data: bytes, step: int) -> list[bytes | None]:
    starts = range(0, len(data), step)
    members = [
        member
        for start in starts
        for member in WarcReader(pa.BufferReader(data)).members(start, start + step)
    ]
    assert [member.offset for member in members] + [len(data)] == [0] + [
        member.end for member in members
    ]
    return [member.block if member.headers else None for member in members]


@pytest.mark.parametrize("step", [1, 2, 7, 64, 100, 10_000])
def test_splits_read_each_record_once_despite_embedded_gzip_magic(step):
    inner_archive = record(b"inner one") + record(b"inner two")
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        inner_archive,
        b"\r\n\r\nWARC/1.1\r\n",
        inner_archive,
    ]
    assert (
        read_in_ranges(b"".join(record(block, level=0) for block in blocks), step)
        == blocks
    )


@pytest.mark.parametrize("step", [300_000, 1 << 20, 1 << 30])
def test_reads_records_larger_than_a_split(step):
    rng = random.Random(1)
    blocks = [rng.randbytes(size) for size in [10, 2_500_000, *[3000] * 200, 70_000]]
    blocks.insert(2, b"".join(map(record, blocks[2:])))
    assert (
        read_in_ranges(b"".join(record(block, level=0) for block in blocks), step)
        == blocks
    )


@pytest.mark.parametrize("step", [1, 13, 90, 10_000])
def test_corruption_is_reported_once_and_reading_continues(step):
    corrupt_record = bytearray(record(b"b" * 50, level=0))
    corrupt_record[-20] ^= 1
    wrong_length = gzip.compress(b"WARC/1.0\r\nContent-Length: 2\r\n\r\nabc\r\n\r\n")
    data = b"junk" + record(b"a") + corrupt_record + record(b"c") + record(b"d")
    data += wrong_length + record(b"e") + record(b"f")[:-3]
    assert read_in_ranges(data, step) == [
        None,
        b"a",
        None,
        b"c",
        b"d",
        None,
        b"e",
        None,
    ]


def test_edge_case_pages_round_trip_across_files_and_splits(
    spark, tmp_path, nothing_broadcast
):
    shared_html = prose("common")
    output_dir = tmp_path / "a 100% odd name"
    rows = [
        (i, f"http://a.example/{i}", shared_html if i % 3 else prose(i))
        for i in range(1, 60)
    ]
    rows += [
        (60, None, None),
        (61, "u:x y\r\nWARC-Type: z", ""),
        (None, "u:", shared_html),
        (62, "u:", prose(0, 400_000)),
    ]
    rows += [(page_id, "u:", "é" * 50) for page_id in (63, 63, 64)] + [
        (page_id, "u:", "x" * 99) for page_id in (65, 66)
    ]
    pages_df = table(spark, rows, page_id="bigint", url="string", html="string")
    pages_df = pages_df.withColumn("digest", F.lit(0)).repartition(3)
    write_warc(
        pages_df,
        str(output_dir),
        crawled_at=datetime(2020, 1, 2, tzinfo=UTC),
        file_bytes=5000,
    )
    files = list(output_dir.glob("*.warc.gz"))
    assert len(files) > 3
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(shared_html.encode())
            for file in files
        )
        == 1
    )

    shutil.copyfile(files[0], output_dir / "part-of-a-lost-attempt.warc.gz")
    records = resolve_revisits(
        read_warc(spark, str(output_dir), split_bytes=100_000)
    ).collect()
    expected = Counter((page_id, html or "") for page_id, _, html in rows)
    assert Counter((row.page_id, row.payload.decode()) for row in records) == expected
    assert all(
        row.declared_digest == f"sha256:{hashlib.sha256(row.payload).hexdigest()}"
        for row in records
    )
    assert {(row.date, row.http_status) for row in records} == {
        ("2020-01-02T00:00:00Z", 200)
    }
    assert {row.url for row in records if row.page_id in (60, 61)} == {
        "about:blank",
        "u:x%20y%0D%0AWARC-Type:%20z",
    }
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == {page_id: 1 for page_id in range(2, 60) if page_id % 3} | {
        None: 1,
        64: 63,
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_reads_third_party_archives(spark, tmp_path):
    block = b"HTTP/1.0 404 Not Found\r\ncontent-TYPE: text/plain\r\n\r\ngone"
    raw_records = [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Type: text/\r\n plain\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: <http://a.example/>\r\nPage-ID: many\r\n"
        b"Content-Type: application/http;msgtype=response\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block),
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:elsewhere>\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "crawl 1+2%.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records)) + b"cut off"
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = resolve_revisits(read_warc(spark, str(tmp_path), split_bytes=150))
    assert collect_sorted_tuples(
        records_df,
        "record_type",
        "url",
        "page_id",
        "http_status",
        "content_type",
        "payload",
    ) == [
        ("damaged", None, None, None, None, None),
        ("response", "http://a.example/", None, 404, "text/plain", b"gone"),
        ("revisit", None, None, None, None, None),
        ("warcinfo", None, None, None, "text/ plain", b"hi"),
    ]


def test_job_matches_reference_sql(spark, medium_data, tmp_path):
    pages = stored(medium_data, "pages")
    data_dir = write_corpus(
        tmp_path,
        pages=pages + [page | {"page_id": -1 - page["page_id"]} for page in pages[:40]],
    )
    assert_same_rows(
        queries.archived_pages(spark, data_dir),
        query_corpus(data_dir, queries_sql.ARCHIVED_PAGES),
    )

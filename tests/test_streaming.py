"""Tests for streaming services across multiple batches, restarts, crashes and receiver failures."""

import io
import json
import time
import urllib.request
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward_shop
from tests.support import (
    append_table_file,
    make_arrow_table,
    assert_same_rows,
    make_event,
    to_pandas,
    message,
    query_arrow,
    collect_sorted_tuples,
    write_tables,
)
from tillwise.functions.times import timestamp_literal
from tillwise.operators.recommend.factors import FactorSettings
from tillwise.plans import streams, streams_sql
from tillwise.sources.folders import Folder
from tillwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from tillwise.sources.streams import TableReplay, read_folder_stream
from tillwise.sources.tables import read_table
from tillwise.streaming import star
from tillwise.streaming.dashboards import (
    DeliveryPolicy,
    ProductUserFeed,
    TransactionFeed,
)
from tillwise.streaming.receivers import Delivery, FolderReceiver, HttpReceiver
from tillwise.streaming.service import build_ledger_range_filter
from tillwise.streaming.tables import MergedTable


class FakeTopic:
    """A directory-backed topic that writes each batch of change messages as one Parquet file."""

    def __init__(self, spark, path: Path):
        path.mkdir()
        self.path = path
        self.stream = read_folder_stream(
            spark, str(path), to_ddl(TABLE_SCHEMAS["change_messages"])
        )

    def send(self, *messages):
        staging_path = self.path / "_draft"
        pq.write_table(make_arrow_table("change_messages", messages), staging_path)
        staging_path.rename(self.path / f"{time.monotonic_ns()}.parquet")


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture(scope="module")
def thirds():
    """Split the edge-case messages into three batches; the last includes duplicates of earlier messages."""
    messages = awkward_shop.tables()["change_messages"]
    return messages[:130], messages[130:260], messages[260:]


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that injects a one-time commit failure for a path suffix.

    The next commit to a matching folder fails at the rename, after its files have been written.
    """
    original_rename = Folder.rename
    failing_suffixes = set()

    def failing_rename(source, target):
        for suffix in list(failing_suffixes):
            if target.path.endswith(suffix):
                failing_suffixes.remove(suffix)
                raise OSError("the disk is gone")
        original_rename(source, target)

    monkeypatch.setattr(Folder, "rename", failing_rename)
    return failing_suffixes.add


def test_merged_table_is_correct_after_each_batch_and_replay(spark, folder):
    table = MergedTable(
        folder, lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount"))
    )
    table.seed(spark.range(1).withColumn("amount", F.lit(1000).cast("long")))
    for batch_id in range(7):
        batch_df = spark.range(2).withColumn("amount", F.lit(2**batch_id))
        table.merge(batch_df, batch_id)
        table.merge(batch_df, batch_id)
        total = 2 ** (batch_id + 1) - 1
        assert collect_sorted_tuples(table.read()) == [(0, 1000 + total), (1, total)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "seed",
        "batch=3",
        "batch=5",
        "batch=6",
    }
    assert [Path(path).name for path in table.obsolete_pieces()] == [
        "batch=0",
        "batch=1",
        "batch=2",
        "batch=4",
    ]


def test_merged_table_deletes_only_its_own_superseded_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("tillwise.streaming.tables.GRACE_BATCHES", 1)
    previous_run_table, table = (
        MergedTable(folder, lambda df: df.distinct()) for _ in range(2)
    )
    for batch_id in range(10):
        (table if batch_id else previous_run_table).merge(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert folder.numbers("batch") == [0, 7, 8, 9]
    assert table.read().count() == table.before(9).count() + 1 == 10


def test_ledger_filter_selects_only_current_offset_range_per_partition(spark):
    offsets = [
        (partition << 48) + offset
        for partition in range(300)
        for offset in (6400, 6500)
    ]
    ledger_df = spark.range(300 * 200).selectExpr(
        "shiftleft(id % 300, 42) + id div 300 AS word"
    )
    range_filter = build_ledger_range_filter(
        spark.createDataFrame(zip(offsets), "msg_offset long")
    )
    assert collect_sorted_tuples(ledger_df.where(range_filter)) == [
        (offset >> 6,) for offset in offsets
    ]


def test_offsets_are_deduplicated_across_batches_and_bitmap_words(folder, topic):
    offsets = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**40, 2**63 - 1]
    loader = star.StarSchemaLoader(folder, outputs=["campaign"])
    for batch in (offsets[::2], [], offsets * 2):
        topic.send(*map(message, batch))
        loader.catch_up(topic.stream)
    output_rows = collect_sorted_tuples(
        loader.tables["campaign"].read(), "msg_offset", "transaction_id"
    )
    assert [offset for offset, _ in output_rows] == offsets
    assert len({transaction_id for _, transaction_id in output_rows}) == len(offsets)


def test_multi_file_table_is_streamed_in_bounded_batches(
    spark, awkward_data, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwise.sources.streams.BATCH_BYTES_PER_CORE", 1)
    messages_df = read_table(spark, awkward_data, "change_messages")
    messages_df.repartition(3).write.parquet(str(tmp_path / "change_messages.parquet"))
    facts_df = streams.star_schema_stream(spark, str(tmp_path), folder.path)
    assert (folder / "transaction").numbers("batch") == [0, 1, 2]
    assert_same_rows(
        facts_df, query_arrow(awkward_data, streams_sql.STAR_SCHEMA_STREAM)
    )


def test_small_batch_writes_few_files_with_many_shuffle_partitions(
    spark, medium_data, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    streams.change_message_rejects(session, medium_data, folder.path)
    assert len(spark.read.parquet((folder / "rejects").path).inputFiles()) <= 2


def customers(folder, data_dir):
    return star.create_customer_upsert(
        folder, read_table(folder.spark, data_dir, "customer_dimension")
    )


def make_calendar_upsert(folder, data_dir):
    return star.TimeDimensionUpsert(
        folder, read_table(folder.spark, data_dir, "time_dimension")
    )


def test_stream_restarts_after_interrupted_first_offset_write(folder, topic):
    offsets_dir = folder / "position" / "offsets"
    # Simulate the temp file Spark leaves when interrupted while writing its first offset log entry.
    Path(offsets_dir.create().path, ".0.c6350fb2.tmp").touch()
    for offset in (1, 2):
        topic.send(message(offset))
        feed = TransactionFeed(folder)
        feed.catch_up(topic.stream)
    assert collect_sorted_tuples(feed.delivered(), "msg_offset") == [(1,), (2,)]


def read_delivered_rows(feed):
    return [
        row
        for file in Path(feed.inbox.path).glob("*.json")
        for row in json.loads(file.read_text())["rows"]
    ]


def test_failed_deliveries_are_recorded_and_retried_until_successful(
    folder, topic, tmp_path
):
    recovery_marker = tmp_path / "repaired"
    folder_receiver = FolderReceiver((folder / "inbox").uri)

    def flaky_receiver(delivery):
        if delivery.offsets[0] % 2 and not recovery_marker.exists():
            raise ConnectionError("not now")
        folder_receiver(delivery)

    feed = ProductUserFeed(
        folder, flaky_receiver, DeliveryPolicy(rows=1, first_pause_seconds=0)
    )
    for batch in ([1, 2, 3], [4, 5]):
        topic.send(*map(message, batch))
        feed.catch_up(topic.stream)
    assert collect_sorted_tuples(feed.delivered(), "msg_offset") == [(2,), (4,)]
    assert (
        list(to_pandas(feed.outstanding())["error"])
        == ["ConnectionError('not now')"] * 3
    )

    recovery_marker.touch()
    for _ in range(2):
        feed.catch_up(topic.stream)
    assert feed.outstanding().isEmpty()
    assert len(read_delivered_rows(feed)) == feed.delivered().count() == 5
    assert feed.failures.read().count() == 3


def test_http_receiver_posts_json_array(monkeypatch):
    requests = []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: requests.append(request) or io.BytesIO(),
    )
    # The URL and API key are dummy values.
    receiver = HttpReceiver("https://dashboard.example/rows?key=made-up")
    receiver(Delivery([7], '[{"userID": 1}]'))
    (request,) = requests
    assert (request.method, request.full_url, request.data) == (
        "POST",
        receiver.url,
        b'[{"userID": 1}]',
    )
    assert "made-up" not in repr(receiver)


HISTORY = [
    make_event(user_id=user, product_id=product)
    for user in (1, 2)
    for product in (10, 11, 12)
]
FAST_FACTOR_SETTINGS = FactorSettings(factor_rank=3, iterations=3)


def test_live_retraining_picks_up_new_users_and_products_across_runs(
    spark, tmp_path, folder
):
    def make_messages(offsets):
        return [
            (
                message(n, user_id=77, product_id=500)
                if n % 2
                else message(n, product_id=10)
            )
            for n in offsets
        ]

    append_table_file(tmp_path, "shop_events", HISTORY)
    for offsets in ([*reversed(range(30))] * 2, range(20, 60)):
        data_dir = append_table_file(
            tmp_path, "change_messages", make_messages(offsets)
        )
        recs = to_pandas(
            streams.recommender_live_retraining(
                spark, data_dir, folder.path, settings=FAST_FACTOR_SETTINGS
            )
        )
    existing_user_recs = recs.query("user_id == 1").sort_values("msg_offset")
    new_user_recs = recs.query("user_id == 77")
    assert list(existing_user_recs["msg_offset"]) == list(range(0, 60, 2))
    assert existing_user_recs["model_version"].is_monotonic_increasing
    assert set(existing_user_recs["model_version"]) == {1, 2, 3, 4}
    assert (
        set(range(21, 60, 2))
        <= set(new_user_recs["msg_offset"])
        <= set(range(11, 60, 2))
    )
    assert {
        entries[0]["product_id"] for entries in new_user_recs["recommendations"]
    } == {500}


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            streams.stream_interaction_refresh,
            "shop_events",
            streams_sql.STREAM_INTERACTION_REFRESH,
        ),
        (
            streams.streaming_services_restart,
            "change_messages",
            streams_sql.SERVICE_OUTPUT_COUNTS,
        ),
        (
            streams.recommendation_engagement_job,
            "change_messages",
            streams_sql.RECOMMENDATION_ENGAGEMENT,
        ),
    ],
    ids=["interactions", "services", "engagement"],
)
def test_rerun_ingests_new_files(
    spark, awkward_data, tmp_path, folder, job, table, statement
):
    tables = awkward_shop.tables()
    for name in ("user_factors", "product_factors"):
        append_table_file(tmp_path, name, tables[name])
    for rows in (tables[table][1::2], tables[table][::2]):
        result_df = job(spark, append_table_file(tmp_path, table, rows), folder.path)
    assert_same_rows(result_df, query_arrow(awkward_data, statement))


def test_interaction_refresh_does_not_copy_event_log(
    spark, awkward_data, tmp_path, folder
):
    result_df = streams.stream_interaction_refresh(spark, awkward_data, folder.path)
    assert_same_rows(
        result_df, query_arrow(awkward_data, streams_sql.STREAM_INTERACTION_REFRESH)
    )
    columns_per_file = [
        pq.read_schema(path).names for path in tmp_path.rglob("*.parquet")
    ]
    assert columns_per_file
    assert not any("event_time" in columns for columns in columns_per_file)


def test_interaction_refresh_rejects_copied_input_to_avoid_double_counting(
    spark, awkward_data, folder
):
    (folder / "input").create()
    with pytest.raises(ValueError, match="count twice"):
        streams.stream_interaction_refresh(spark, awkward_data, folder.path)


def test_table_replay_rejects_file_overwritten_after_replay(spark, tmp_path, folder):
    def replay(rows):
        events_df = read_table(
            spark, write_tables(tmp_path / "data", shop_events=rows), "shop_events"
        )
        return list(TableReplay(events_df, folder, parts=2).arrivals())

    assert [len(replay(HISTORY)) for _ in range(2)] == [2, 0]
    with pytest.raises(ValueError, match="has changed"):
        replay([make_event(user_id=user) for user in range(99)])


def test_fact_load_is_idempotent_after_crash_or_restart(
    spark, awkward_data, folder, crash_once
):
    crash_once("campaign/batch=0")
    with pytest.raises(StreamingQueryException, match="the disk is gone"):
        streams.warehouse_fact_load(spark, awkward_data, folder.path)
    for _ in range(2):
        totals_df = streams.warehouse_fact_load(spark, awkward_data, folder.path)
    assert_same_rows(
        totals_df, query_arrow(awkward_data, streams_sql.WAREHOUSE_FACT_LOAD)
    )


def test_jobs_use_custom_price_bands_and_receiver(spark, tmp_path, folder):
    data_dir = append_table_file(tmp_path, "change_messages", [message(1)])
    custom_inbox = (folder / "elsewhere").create()
    assert (
        streams.product_dimension_upsert(
            spark, data_dir, price_bands=(0, 10, 20)
        ).first()["price_range"]
        == "medium"
    )
    streams.product_user_dashboard_feed(
        spark, data_dir, receiver=FolderReceiver(custom_inbox.uri)
    )
    assert read_delivered_rows(SimpleNamespace(inbox=custom_inbox)) == [
        {"productID": 1, "userID": 1}
    ]

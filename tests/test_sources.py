"""Tests for file sources, folder storage, message decoding and the SQL warehouse."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tests import awkward_shop
from tests.awkward_shop import MALFORMED_LINES, VALID_LINE
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    to_pandas,
    message,
    get_physical_plan,
    query_arrow,
    collect_sorted_tuples,
    write_tables,
)
from tillwise.plans import churn, ingest, segments, segments_sql, warehouse
from tillwise.session import run_concurrently
from tillwise.sources.event_csv import SourceFileChangedError, parse_lines, read_events
from tillwise.sources.folders import (
    Folder,
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tillwise.sources.messages import decode_changes
from tillwise.sources.schemas import EVENT_SCHEMA, PAYLOAD_SCHEMA, TABLE_SCHEMAS
from tillwise.sources.streams import parse_kafka_records
from tillwise.sources.tables import SchemaMismatchError, read_validated_table
from tillwise.sources.warehouse import SqlWarehouse, spellings


def parse_log_lines(spark, lines):
    rows = [
        {"line_id": line_id, "file_name": "log.csv", "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    return parse_lines(
        spark.createDataFrame(make_arrow_table("event_file_lines", rows))
    )


def write_log(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\r\n".join([",".join(EVENT_SCHEMA), *lines]) + "\r\n",
        encoding="utf-8-sig",
        newline="",
    )


def test_malformed_lines_get_first_matching_reject_reason(spark):
    assert (
        dict(
            collect_sorted_tuples(
                parse_log_lines(spark, MALFORMED_LINES), "line_text", "reason"
            )
        )
        == MALFORMED_LINES
    )


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng, buffer = random.Random(0), io.StringIO()
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "a",
        "#",
        "'",
        "é",
        "\U0001f600",
        "null",
        "\u2028",
        "\x00",
        "\ufeff",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3))
        for _ in range(3000)
    ]
    rows.append(('a,"' * 20_000, "b" * 100_000, "c"))
    for code, brand, session in rows:
        writer = csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="\n",
        )
        writer.writerow(
            ["2019-10-05 14:03:09 UTC", "view", 1, "", code, brand, "", 3, session]
        )

    parsed_df = parse_log_lines(spark, buffer.getvalue().split("\n")[:-1])
    assert collect_sorted_tuples(
        parsed_df, "line_id", "reason", "category_code", "brand", "user_session"
    ) == [
        (line_id, None, *[field or None for field in row])
        for line_id, row in enumerate(rows)
    ]


def test_incremental_ingest_loads_only_new_files(spark, tmp_path, folder):
    log_dir = tmp_path / "logs"
    write_log(log_dir / "2019-10.csv", VALID_LINE, VALID_LINE, "broken")
    assert ingest.event_csv_ingest(spark, "", folder.path, str(log_dir)).count() == 2

    write_log(log_dir / "2019-11.csv", VALID_LINE.replace("10-05", "11-06"), "")
    for _ in range(2):
        events_df = ingest.event_csv_ingest(spark, "", folder.path, str(log_dir))
    assert collect_sorted_tuples(events_df.groupBy("event_date").count()) == [
        (date(2019, 10, 5), 2),
        (date(2019, 11, 6), 1),
    ]
    assert to_pandas(events_df)["line_id"].is_unique
    assert_same_rows(events_df.select(*EVENT_SCHEMA), read_events(spark, str(log_dir)))
    quarantined = collect_sorted_tuples(
        ingest.event_csv_rejects(spark, "", folder.path, str(log_dir)),
        "file_name",
        "line_text",
    )
    assert [(Path(name).name, line) for name, line in quarantined] == [
        ("2019-10.csv", "broken"),
        ("2019-11.csv", ""),
    ]
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(
        events_df.where("event_date = '2019-11-06'")
    )


def test_ingest_loads_appended_lines_and_rejects_rewritten_file(
    spark, tmp_path, folder
):
    session = spark.newSession()
    log_path = tmp_path / "2019-10.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [
        VALID_LINE.replace("10-05", f"10-1{day % 3}") if day % 4 else f"broken {day}"
        for day in range(9)
    ]
    for line_count in (5, 9):
        write_log(log_path, *lines[:line_count])
        events_df = ingest.event_csv_ingest(session, "", folder.path, str(log_path))
    assert_same_rows(
        events_df.select(*EVENT_SCHEMA), read_events(session, str(log_path))
    )
    assert to_pandas(events_df)["line_id"].is_unique
    assert collect_sorted_tuples(
        spark.read.parquet((folder / "quarantine").path), "line_text"
    ) == [(line,) for line in lines[::4]]

    write_log(log_path, *lines[1:], *lines[1:])
    with pytest.raises(SourceFileChangedError, match=r"2019-10\.csv"):
        ingest.event_csv_rejects(session, "", folder.path, str(log_path))


def test_monthly_rfm_loads_new_lines_and_reuses_snapshot_when_unchanged(
    spark, awkward_data, folder, tmp_path, monkeypatch
):
    lines = sorted(
        awkward_shop.tables()["event_file_lines"], key=lambda line: line["line_id"]
    )
    segments.monthly_rfm_job(
        spark,
        write_tables(tmp_path / "early", event_file_lines=lines[:100]),
        folder.path,
    )
    updated_df = segments.monthly_rfm_job(spark, awkward_data, folder.path)
    assert_same_rows(
        updated_df, query_arrow(awkward_data, segments_sql.CSV_LOG_QUARTILE_SCORES)
    )

    monkeypatch.delattr(segments, "parse_once")
    assert_same_rows(
        segments.monthly_rfm_job(spark, awkward_data, folder.path), updated_df
    )
    assert (
        to_pandas(folder.read_report("label_profile"))["buyers"].sum()
        == updated_df.count()
    )
    assert spark.read.parquet((folder / "quarantine").path).count() == len(
        MALFORMED_LINES
    )


def test_csv_export_matches_source_table_with_empty_fields_as_null(
    spark, small_data, tmp_path
):
    churn_df = spark.read.parquet(f"{small_data}/churn_rows.parquet")
    string_cols = {
        "category_id": F.col("category_id").cast("string"),
        "event_time": F.concat("event_time", F.lit(" UTC")),
    }
    export_pdf = (
        to_pandas(churn_df.withColumns(string_cols))
        .set_index("row_index")
        .rename_axis(None)
    )
    export_pdf.rename(columns=str.capitalize).to_csv(tmp_path / "export.csv")
    assert_same_rows(
        read_validated_table(spark, "", "churn_rows", str(tmp_path / "export.csv")),
        churn_df.replace("", None),
    )
    assert churn.churn_rows_cleaning(
        spark, "", csv_files=str(tmp_path / "export.csv")
    ).count()


def test_read_validated_table_rejects_schema_mismatch(spark, small_data, tmp_path):
    events_df = spark.read.parquet(f"{small_data}/shop_events.parquet")
    events_df.drop("brand").withColumn("price", F.lit("1")).write.parquet(
        str(tmp_path / "shop_events.parquet")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="brand should be string but is missing; price should be double",
    ):
        read_validated_table(spark, str(tmp_path), "shop_events")


def test_payload_decoding_matches_python_json_parser(spark):
    def coerce_field(name, value):
        if PAYLOAD_SCHEMA[name] == "string":
            return value if isinstance(value, str) else None
        if PAYLOAD_SCHEMA[name] == "double":
            return (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            )
        bits = 31 if PAYLOAD_SCHEMA[name] == "int" else 63
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    def parse_expected(body):
        try:
            payload = json.loads(body)["payload"]
        except ValueError:
            return None
        return tuple(coerce_field(name, payload.get(name)) for name in field_names)

    # Synthetic message bodies: any JSON value can appear in any field, and some bodies are truncated.
    rng = random.Random(1)
    field_names = ["user_id", "age", "price", "brand", "city"]
    values = [
        "null",
        "true",
        "7",
        "-0",
        "2.50",
        "1E2",
        "1e400",
        "4294967296",
        "9" * 30,
        "[]",
        '{"age": [1, "}"]}',
    ]
    values += [
        json.dumps(value) for value in (*values, "", " 7", "é\n", "NaN", "Infinity")
    ]
    bodies = []
    for _ in range(3000):
        pad = rng.choice(["", " ", "\n\t"])
        fields = ",".join(
            f'"{name}":{pad}{rng.choice(values)}{pad}'
            for name in rng.sample([*field_names, "extra"], k=5)
        )
        body = f'{{"payload":{{{fields}}}}}'
        bodies.append(body[: rng.randrange(len(body))] if rng.random() < 0.2 else body)

    messages_df = spark.createDataFrame(
        make_arrow_table(
            "change_messages", [message(*pair) for pair in enumerate(bodies)]
        )
    )
    actual = dict(
        decode_changes(messages_df, field_names)
        .select("msg_offset", "payload")
        .collect()
    )
    assert [
        (body, actual[offset])
        for offset, body in enumerate(bodies)
        if actual[offset] != parse_expected(body)
    ] == []


def test_kafka_offsets_are_unique_across_partitions(spark):
    sent_at = datetime(2019, 3, 10, 2, 30)
    records_df = spark.createDataFrame(
        [
            (partition, 5, sent_at.replace(tzinfo=timezone.utc), "é".encode())
            for partition in (0, 1)
        ],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert collect_sorted_tuples(parse_kafka_records(records_df)) == [
        (5, sent_at, "é"),
        (2**48 + 5, sent_at, "é"),
    ]


def test_snapshot_is_atomic_and_not_overwritten(spark, folder):
    failing_df = spark.range(0, 100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        (folder / "table").snapshot(lambda: failing_df)
    assert not (folder / "table").exists()
    assert (folder / "table").snapshot(lambda: spark.range(3)).count() == 3
    assert (folder / "table").snapshot(lambda: spark.range(9)).count() == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_short_lived_scratch_removes_its_own_tables_only(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (files,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).inputFiles()]
        )
    assert files
    assert not any(Folder(spark, file).exists() for file in files)
    assert retained_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an empty in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def test_segmentation_reads_and_writes_via_jdbc(spark, awkward_data, database):
    table_names = {"customer_dimension": "customers", "segmentation": "scored_orders"}
    for name in (
        "transaction_fact",
        "campaign_fact",
        "customer_dimension",
        "time_dimension",
    ):
        df = spark.read.parquet(f"{awkward_data}/{name}.parquet")
        varchar_ddl = ", ".join(
            f"{column} VARCHAR(100)"
            for column, dtype in TABLE_SCHEMAS[name].items()
            if dtype == "string"
        )
        writer = df.toDF(*map(str.upper, df.columns)).write.option(
            "createTableColumnTypes", varchar_ddl
        )
        writer.jdbc(database, table_names.get(name, name))

    expected_df = warehouse.warehouse_segmentation_job(spark, awkward_data)
    jdbc_df = warehouse.warehouse_segmentation_job(
        spark, database, target=database, table_names=table_names
    )
    assert_same_rows(jdbc_df, expected_df)
    assert spark.read.jdbc(database, "scored_orders").count() == expected_df.count()
    assert jdbc_df.rdd.getNumPartitions() > 1

    # A legacy table uses different column names and has no study date column.
    legacy_names = {
        "campaign_1": "campion_1",
        "num_deals_purchases": "NumDealsPurchases",
    }
    column_map = {"segment": "tier"}
    expected_df.limit(0).withColumnsRenamed(legacy_names | column_map).write.jdbc(
        database, "segmentation"
    )
    for _ in range(2):
        appended_df = warehouse.warehouse_segmentation_job(
            spark, awkward_data, target=database, column_names=column_map
        )
    assert_same_rows(appended_df, expected_df)
    assert spark.read.jdbc(database, "segmentation").count() == expected_df.count()


def test_column_mapping_rejects_missing_target_column():
    with pytest.raises(SchemaMismatchError, match="no column for segment;"):
        spellings(
            ["campaign_2", "rfm_score", "segment"],
            ["CAMPION_2", "RfmScore", "tier"],
            {},
        )


def test_sql_append_is_atomic_and_idempotent(spark, database):
    target = SqlWarehouse(spark, database)
    study_date = date(2019, 11, 1)
    df = spark.range(0, 100, numPartitions=4).withColumn("segment", F.lit("champions"))
    with pytest.raises(Exception, match="is not true"):
        target.append_segmentation(
            df.where(F.assert_true(F.col("id") < 99).isNull()), study_date
        )
    assert target.segmentation(study_date).isEmpty()

    assert target.append_segmentation(df, study_date)
    assert not target.append_segmentation(df, study_date)
    assert target.append_segmentation(df.limit(3), date(2019, 12, 1))
    assert_same_rows(target.segmentation(study_date), df)

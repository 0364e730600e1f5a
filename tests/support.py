"""Test helpers for building small tables and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillwise.operators.joins import BROADCAST_ROWS_SETTING
from tillwise.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

# Treat every table as too large to broadcast, so tests exercise the query plans used for large data.
NO_BROADCAST_CONFIG = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

OCTOBER_START = datetime(2019, 10, 1)
ABSENT = object()


def parametrize_shops(*shops: str):
    """Parametrize a test's ``data_dir`` fixture over the given shop datasets, named as in ``conftest``."""
    return pytest.mark.parametrize("data_dir", shops, indirect=True)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named shop table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every shop table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Append one Parquet part file to a table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part {len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


def make_event(event_type: str = "view", day: float = 0, **columns) -> dict:
    """Build a shop event that occurs ``day`` days after the start of October 2019."""
    defaults = {
        "product_id": 1,
        "category_id": 7,
        "price": 10.0,
        "user_id": 1,
        "user_session": "s",
    }
    return {
        "event_time": OCTOBER_START + timedelta(day),
        "event_type": event_type,
        **defaults,
        **columns,
    }


def body(**fields) -> str:
    """Build a CDC message body from valid defaults and field overrides. Pass ``ABSENT`` to omit a field."""
    # The customer details are synthetic.
    payload = {
        "event_time": 1575360909000000,
        "event_type": "view",
        "product_id": 1,
        "category_id": 7,
        "category_code": "garden.tools",
        "brand": "acme",
        "price": 12.5,
        "revenue": 99.0,
        "user_id": 1,
        "user_session": "s",
        "first_name": "Ada",
        "last_name": "Sample",
        "email": "ada@shop.example",
        "phone_number": "+999-000",
        "country": "Nowhere",
        "city": "Anytown",
        "gender": "F",
        "age": 30,
        **{f"campion_{number}": number % 2 for number in range(1, 6)},
        "start_date": 17962,
        "used_discount": 1,
        **fields,
    }
    return json.dumps(
        {
            "schema": {},
            "payload": {
                key: value for key, value in payload.items() if value is not ABSENT
            },
        }
    )


def message(offset: int, text: str | None = ABSENT, **fields) -> dict:
    """Build a CDC message whose body is ``text`` if given, or ``body(**fields)`` otherwise."""
    sent_at = datetime(2019, 12, 3) + timedelta(seconds=offset % 100_000)
    return {
        "msg_offset": offset,
        "sent_at": sent_at,
        "body": body(**fields) if text is ABSENT else text,
    }


def query_arrow(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def query_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    """Run ``query_arrow`` and return the result as a pandas DataFrame."""
    return query_arrow(data_dir, statement).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or "*")).collect()), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: "double" in str(actual[name].type)
    )
    sorted_rows = [
        sorted(
            zip(*(table[name].to_pylist() for name in sort_columns), strict=True),
            key=_sort_key,
        )
        for table in (actual, expected)
    ]
    mismatches = [
        pair for pair in zip(*sorted_rows, strict=True) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {sort_columns}, such as {mismatches[0]}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage completed in the ``with`` block."""
    sc, stages = spark.sparkContext, []
    tag = f"measured-{spark._jvm.java.util.UUID.randomUUID()}"
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = spark._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Spark quickly evicts skipped stages from the status store.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages += [
        stage
        for stage in map(jvm_sc.statusStore().lastStageAttempt, retained_ids)
        if stage.numCompleteTasks()
    ]


def compute_neighbour_recall(
    neighbours: pd.DataFrame, ids, vectors: np.ndarray, k: int = 49
) -> float:
    """Validate the distances and order of each product's neighbours, and return mean recall@k against brute force."""
    id_index = pd.Index(ids)
    effective_k = min(k, len(ids) - 1)
    hits = 0
    assert not neighbours.duplicated(["anchor_id", "product_id"]).any()
    assert (neighbours["anchor_id"] != neighbours["product_id"]).all()
    ranked = neighbours.sort_values(["anchor_id", "distance", "product_id"])
    assert (ranked["position"] == ranked.groupby("anchor_id").cumcount() + 1).all()
    assert ranked["position"].max() <= k

    anchors, candidates = (
        vectors[id_index.get_indexer(neighbours[column])]
        for column in ("anchor_id", "product_id")
    )
    np.testing.assert_allclose(
        neighbours["distance"],
        np.linalg.norm(anchors - candidates, axis=1),
        rtol=0,
        atol=5.01e-7,
    )
    for anchor_id, reported_distances in neighbours.groupby("anchor_id")["distance"]:
        true_distances = np.sqrt(
            np.maximum(2 - 2 * (vectors @ vectors[id_index.get_loc(anchor_id)]), 0)
        )
        hits += (
            reported_distances.to_numpy()
            <= np.partition(true_distances, effective_k)[effective_k] + 5.01e-7
        ).sum()
    return hits / (effective_k * len(ids))


def _sort_key(row: tuple) -> tuple:
    def normalise(value):
        if isinstance(value, list | dict):
            return 0
        return round(value, 7) if isinstance(value, float) else value

    return tuple((1, 0) if value is None else (0, normalise(value)) for value in row)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right

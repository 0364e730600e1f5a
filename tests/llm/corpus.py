"""Helpers for building and reading small test corpora. All words, pages and addresses are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.queries import TABLES
from tillwise.sources.tables import create_dataframe

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}


def prose(seed: object, num_words: int = 120, syllables: list[str] = SYLLABLES) -> str:
    """Generate clean, deterministic text. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholders suffixed with ``mark``."""
    return " ".join(
        f"new{index}x{mark}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def table(spark: SparkSession, rows: Iterable[tuple], **schema: str) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as ``column=type`` keyword arguments."""
    return create_dataframe(spark, rows, schema)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)), doc_id="bigint", text="string")


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a DataFrame into a dict mapping ``key_col`` to ``value_col``."""
    return dict(df.select(key_col, value_col).collect())


def write_corpus(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty; omitted columns are null."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table in ``data_dir``."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_corpus(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))

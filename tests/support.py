"""Test helpers for building small inputs and comparing results."""

import json
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rulescope.queries.definitions import build_sql
from rulescope.storage.scratch import create_local_dataframe
from rulescope.storage.tables import Table

INGESTED_AT = datetime(2024, 6, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def make_document(number, **overrides) -> dict:
    """Build a document in the API response format. Keyword arguments override or add fields."""
    return {
        "document_number": number,
        "title": f"Title of {number}",
        "abstract": "New capital rules for lenders.",
        "type": "Rule",
        "publication_date": "2024-05-31",
        "agencies": [{"name": "Ledger Bureau"}],
        "pdf_url": f"https://files.example/{number}.pdf",
        **overrides,
    }


def make_landing_row(*documents, at=INGESTED_AT, url=None, link=None) -> tuple:
    """Build a landing table row containing one page of documents."""
    return json.dumps({"next_page_url": link, "results": documents}), at, url


def make_df(spark, table: Table, rows) -> DataFrame:
    """Create a DataFrame with the table's schema from tuples or dicts; missing keys become null."""
    tuples = [
        tuple(map(row.get, table.columns)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_dataframe(spark, table.ddl, tuples).repartition(2)


def write_inputs(input_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    """Append the given rows to each input table as one new Parquet file."""
    for table, rows in rows_by_table.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
        )
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        table_dir = Path(input_dir, f"{table.name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )
    return str(input_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by repr for a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def run_sql(input_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet input tables."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern), hive_partitioning=False).create_view(
                path.stem
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert _row_counts(actual_table) == _row_counts(expected_table)


def assert_matches_sql(actual: DataFrame, query_name: str, input_dir) -> None:
    """Assert that the DataFrame matches the result of the named SQL query on the input tables."""
    assert_rows_equal(actual, run_sql(input_dir, build_sql(query_name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_last_write_plan(spark, path: str) -> str:
    """Return the executed physical plan of the latest write to a path, last operator first."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    plan = next(plan for plan in plans if f"Arguments: file:{path}," in plan)
    return plan.partition("== Initial Plan ==")[0]


class CallLog:
    """File-backed log shared across processes, so tests can count calls made in Spark tasks."""

    def __init__(self, path: Path):
        self.path = path
        path.touch()

    def add(self, *values: str) -> None:
        """Append the values to the log."""
        with self.path.open("a") as log:
            log.write("".join(json.dumps(value) + "\n" for value in values))

    def values(self) -> list[str]:
        """Return all recorded values in sorted order."""
        return sorted(map(json.loads, self.path.read_text().splitlines()))


def _row_counts(table: pa.Table) -> Counter:
    def normalize_value(column_name, value):
        if isinstance(value, float):
            return f"{value + 2:.9f}"
        if column_name.endswith("_json") and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return repr(value)

    return Counter(
        tuple(normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )

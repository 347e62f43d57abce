"""Test helpers for building small tables, running DuckDB queries and comparing results."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import quartermill
from quartermill.sources import schemas

LANDING_SCHEMAS = {
    "sector_lists": schemas.SECTOR_LISTS,
    "sector_pages": schemas.SECTOR_PAGES,
    "ticker_snapshots": schemas.TICKER_SNAPSHOTS,
    "metric_pages": schemas.METRIC_PAGES,
    "release_pages": schemas.RELEASE_PAGES,
    "load_log": schemas.LOAD_LOG,
    "estimate_history": schemas.ESTIMATE_HISTORY,
    "archive_files": schemas.ARCHIVE_FILES,
    "scraped_records": schemas.SCRAPED_RECORDS,
    "pages": schemas.PAGES,
}
# DuckDB reference queries, keyed by job name.
SQL_QUERIES = {
    file.stem: file.read_text(encoding="utf-8")
    for file in sorted(Path(quartermill.__file__).parent.glob("*/sql/*.sql"))
}


def at(text):
    return dt.datetime.fromisoformat(text)


def day(text):
    return dt.date.fromisoformat(text)


def _to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or a landing table name."""
    schema = LANDING_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_landing_tables(landing_dir, **tables):
    """Append one Parquet file to each named landing table and return the landing directory."""
    for name, rows in tables.items():
        table_dir = Path(landing_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(rows, LANDING_SCHEMAS[name]),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(landing_dir)


def write_large_loads(spark, landing_dir):
    """Write two 60,000-row loads to ``estimate_history``: EPS 1 on 20 April and EPS 2 on 30 April."""
    spark.sql(
        """SELECT id % 2 AS load_id, make_timestamp_ntz(2024, 4, 20 + 10 * (id % 2), 0, 0, 0) AS loaded_at,
            concat('T', id DIV 40) AS tic, concat(2000 + id DIV 2 % 20, 'Q1') AS calendar_qrt, 'Actual' AS source,
            calendar_qrt AS qrt, double(1 + id % 2) AS eps, double(NULL) AS revenue
        FROM range(120000)"""
    ).write.parquet(f"{landing_dir}/estimate_history.parquet")
    return str(landing_dir)


def count_sorts(df):
    """Count the Sort operators in a DataFrame's physical plan."""
    return df._jdf.queryExecution().executedPlan().toString().count("- Sort [")


def read_landing_rows(landing_dir, name):
    return pq.read_table(f"{landing_dir}/{name}.parquet").to_pylist()


def get_data_file_mtimes(directory):
    """Return ``(path, mtime_ns)`` pairs for all Spark part files under a directory."""
    return {(file, file.stat().st_mtime_ns) for file in Path(directory).rglob("part-*")}


def measure_shuffle_rows(df):
    """Execute a query and return the row count written by each shuffle, keyed by its output partitioning."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    rows_written = {}
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            rows_written[node.outputPartitioning().toString()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return rows_written


def run_sql(landing_dir, sql):
    """Run a DuckDB query over the landing tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in LANDING_SCHEMAS:
            path = Path(landing_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or iterable as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = zip(*(column.to_pylist() for column in result.toArrow().columns))

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same(actual, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        is_match = row == expected_row or (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        )
        assert (
            is_match
        ), f"got {row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df, landing_dir, sql):
    columns, rows = run_sql(landing_dir, sql)
    assert df.columns == columns, f"got columns {df.columns}, wanted {columns}"
    assert_same(df, rows)

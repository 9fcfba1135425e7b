"""Helpers for building test inputs and comparing results."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

_LINES = pa.schema({"line_id": pa.int64(), "line": pa.string()})
SCHEMAS = {
    "action_log": _LINES.append(pa.field("arrived_at", pa.timestamp("us", "UTC"))),
    "job_postings": _LINES,
    "train_lines": _LINES,
    "test_lines": _LINES,
    "schools": pa.schema(
        dict.fromkeys(("id", "user_id", "city_code", "region_code"), pa.string())
    ),
    "saved_models": pa.schema(
        {
            "model_id": pa.int64(),
            "weights": pa.list_(pa.float64()),
            "intercept": pa.float64(),
            "threshold": pa.float64(),
        }
    ),
}


def make_tsv_line(*fields):
    return "\t".join(map(str, fields))


def make_action_line(
    user="1", school="10", job="100", bg="0", what="view", when="2024-03-01 10:00:00"
):
    return make_tsv_line(bg, what, user, when, school, job)


def make_posting_line(job, region, width=55):
    return make_tsv_line(*[job, 'a "title', region, *[""] * width][:width])


def numbered(lines):
    return [(10 * i, line) for i, line in enumerate(lines, start=1)]


def with_arrival_times(
    lines, start=datetime(2024, 3, 1, tzinfo=UTC), gap=timedelta(minutes=35)
):
    return [(*row, start + i * gap) for i, row in enumerate(numbered(lines))]


def make_lines_df(spark, lines):
    return spark.createDataFrame(to_arrow_table("test_lines", numbered(lines)))


def to_arrow_table(table, rows):
    schema = SCHEMAS[table]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])),
            Path(data_dir, f"{table}.parquet"),
        )
    return str(data_dir)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_text(data_dir, table, output_dir):
    """Export a table's ``line`` column as a TSV file and return its path."""
    path = Path(output_dir, f"{table}.tsv")
    path.write_text(
        "".join(row["line"] + "\n" for row in read_table_rows(data_dir, table)),
        encoding="utf-8",
    )
    return str(path)


def run_sql(query, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row):
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df, query, data_dir):
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_one_shared_parse(plans):
    """Assert that at least two plans use parsed lines and that all of those read the same disk cache."""
    plan_prefixes = [plan.partition("split(")[0] for plan in plans if "split(" in plan]
    caches = [
        re.findall(r"InMemoryRelation (\[.*\]), StorageLevel\(disk, 1", prefix)
        for prefix in plan_prefixes
    ]
    assert len(caches) >= 2 and all(len(matches) == 1 for matches in caches)
    assert len({re.sub(r"#\d+", "", columns) for (columns,) in caches}) == 1

"""Helpers for comparing Spark results against DuckDB and expected rows."""

import io
import math
import os
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql.functions import spark_partition_id

from tallyhouse.sources.dataset import TABLE_SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        path_glob = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')")
    return connection


def collect_rows(df):
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def as_multiset(rows):
    """Convert rows or a DataFrame to a multiset in which NaN equals NaN."""
    rows = collect_rows(rows) if hasattr(rows, "collect") else rows
    return Counter(
        tuple("<NaN>" if value != value else value for value in row) for row in rows
    )


def get_physical_plan(df, mode="formatted"):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_task_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def shuffled_by(spark):
    """Yield a counter that is populated on exit with the block's shuffle ``rows`` and ``bytes``.

    It also records ``rows_read``, the number of input rows from tables and checkpoints.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics.update(rows_read=stage.inputRecords())


def local_path(location):
    return Path(location.removeprefix("file:"))


def data_files(location):
    """Return the part files under a folder. Spark generates new file names on every write."""
    return set(local_path(location).rglob("part-*"))


def assert_matches_sql(df, query, data_dir, ordered=False):
    """Assert that ``df`` matches the DuckDB query's schema and rows, within float tolerance."""
    expected = connect(data_dir).sql(query)
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in types))
    )
    assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    return [
        f"{value + 0.0:.8e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (a != a and b != b)
    return a == b

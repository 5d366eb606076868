"""Tests that streaming queries match their batch results after a restart replays a micro-batch."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.plans import streams
from tallyhouse.sources import archive, dataset, mergeable
from tallyhouse.sources.csv_format import SALES_FILES
from tallyhouse.streaming import dedup, ingest, sinks, totals
from tests import samples
from tests.awkward import write_edge_case_dataset
from tests.compare import (
    assert_matches_sql,
    as_multiset,
    data_files,
    local_path,
    get_physical_plan,
    collect_rows,
)


def delete_first_commit(output_dir):
    """Simulate a crash after the first micro-batch is written but before it is committed."""
    for commit in local_path(output_dir).glob("checkpoint/commits/*0*"):
        commit.unlink()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run_interrupted(spark, data_dir, tmp_path):
    """Return a function that streams a table in two halves with a simulated crash in between."""

    def run(table_name, start_query, output_dir):
        arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        input_dir = tmp_path / "arrivals" / f"{table_name}.parquet"
        input_dir.mkdir(parents=True)

        def write_and_process(file_name, batch):
            pq.write_table(batch, input_dir / file_name)
            start_query(
                dataset.stream_table(spark, str(input_dir.parent), table_name)
            ).awaitTermination()

        write_and_process(
            "second_half.parquet", arrow_table.slice(len(arrow_table) // 2)
        )
        delete_first_commit(output_dir)
        write_and_process(
            "first_half.parquet", arrow_table.slice(0, len(arrow_table) // 2)
        )

    return run


@pytest.mark.parametrize(
    ("start", "read", "statement"),
    [
        (
            dedup.start_distinct_lines,
            sinks.read_appended,
            streams.STREAM_DROP_DUPLICATES_SQL,
        ),
        (
            totals.start_monthly_revenue,
            sinks.read_upserted,
            streams.STREAM_MONTHLY_REVENUE_SQL,
        ),
        (
            totals.start_customer_totals,
            sinks.read_upserted,
            streams.STREAM_CUSTOMER_TOTALS_SQL,
        ),
        (
            totals.start_quality_monitor,
            sinks.read_upserted,
            streams.STREAM_QUALITY_MONITOR_SQL,
        ),
    ],
    ids=["distinct lines", "monthly revenue", "customer totals", "quality monitor"],
)
def test_line_streams_recover_from_crash(
    spark, data_dir, tmp_path, run_interrupted, start, read, statement
):
    output_dir = str(tmp_path / "stream")
    run_interrupted("order_lines", lambda lines: start(lines, output_dir), output_dir)
    assert_matches_sql(read(spark, output_dir), statement, data_dir)


def test_customer_totals_compaction_limits_files_per_bucket(
    spark, data_dir, tmp_path, run_interrupted, monkeypatch
):
    monkeypatch.setattr(mergeable, "MIN_ROWS_TO_COMPACT", 1)
    output_dir = str(tmp_path / "stream")
    run_interrupted(
        "order_lines",
        lambda lines: totals.start_customer_totals(lines, output_dir),
        output_dir,
    )
    totals_df = sinks.read_upserted(spark, output_dir)
    assert_matches_sql(totals_df, streams.STREAM_CUSTOMER_TOTALS_SQL, data_dir)
    # Each bucket has one file of changed rows and at most one file of unchanged rows.
    files_per_bucket = Counter(
        file.parent for file in data_files(f"{output_dir}/table/data")
    )
    assert max(files_per_bucket.values()) <= 2


def test_duplicates_are_prefiltered_before_hashing(spark):
    distinct_rows = [
        ("a", 0.0, [1]),
        ("a", 0.0, [2]),
        ("", None, None),
        (None, None, None),
    ]
    duplicate_rows = [*distinct_rows, ("a", -0.0, [1]), ("", float("nan"), None)]
    df = spark.createDataFrame(
        distinct_rows + duplicate_rows, "name string, row double, tags array<int>"
    )
    deduped_df = dedup.first_sightings(df.coalesce(1))
    plan = get_physical_plan(deduped_df, "simple")
    assert plan.rindex("sha2") < plan.index("MapInArrow")
    assert sorted(map(repr, map(tuple, deduped_df.collect()))) == sorted(
        map(repr, distinct_rows)
    )
    assert dedup.first_sightings(df.limit(0)).isEmpty()


def test_ingest_writes_records_exactly_once_after_crash(
    spark, data_dir, tmp_path, run_interrupted
):
    output_dir = str(tmp_path / "stream")

    def start_query(stream):
        return ingest.start_ingest(
            archive.as_records(stream, SALES_FILES), SALES_FILES, output_dir
        )

    run_interrupted("order_line_csv", start_query, output_dir)
    ingested_df = ingest.ingested_rows(spark, output_dir)
    assert_matches_sql(ingested_df, streams.STREAM_CSV_INGEST_SQL, data_dir)
    source_df = dataset.read_table(spark, data_dir, "order_line_csv").filter(
        "record_no > 0"
    )
    assert (
        ingested_df.count() + ingest.rejected_records(spark, output_dir).count()
        == source_df.count()
    )


def test_cleaning_reuses_initial_fill_values_after_crash(
    spark, data_dir, warehouse, run_interrupted
):
    other_listings = samples.listings_frame(
        spark, [samples.make_listing(seller="someone else")]
    )
    history_dfs = iter([dataset.listings(spark, data_dir), other_listings])

    def start_query(stream):
        return dedup.start_cleaning_listings(
            stream, next(history_dfs), warehouse, "cleaned"
        )

    run_interrupted("listings", start_query, warehouse.path("cleaned"))
    cleaned_df = sinks.read_appended(spark, warehouse.path("cleaned"))
    assert_matches_sql(cleaned_df, streams.STREAM_CLEAN_LISTINGS_SQL, data_dir)


def test_folder_ingest_loads_new_files_exactly_once(spark, tmp_path):
    output_dir = str(tmp_path / "stream")
    for line_id, file_name in enumerate(
        ["first.csv", "second [copy] 100%.csv"], start=1
    ):
        records = [
            samples.SALES_HEADER,
            samples.sales_record(line_id=line_id, city="Malmö"),
        ]
        input_dir = samples.write_csv_files(
            tmp_path / "inbox", {file_name: records}, "latin1"
        )
        delete_first_commit(output_dir)
        ingest.start_folder_ingest(
            spark, input_dir, SALES_FILES, output_dir
        ).awaitTermination()
    ingested_df = ingest.ingested_rows(spark, output_dir).select("line_id", "city")
    assert as_multiset(ingested_df) == as_multiset([(1, "Malmö"), (2, "Malmö")])


def test_running_stream_updates_past_month_after_each_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "order_lines.parquet"
    output_dir = str(tmp_path / "stream")
    input_dir.mkdir()
    single_line = samples.arrow_table([samples.make_line()], schemas.STORED_LINE)
    lines = dataset.stream_table(spark, str(tmp_path), "order_lines")
    query = totals.start_monthly_revenue(lines, output_dir, interval="100 milliseconds")
    try:
        for n in (1, 2):
            pq.write_table(single_line, tmp_path / "new")
            (tmp_path / "new").rename(input_dir / f"{n}.parquet")
            query.processAllAvailable()
            assert collect_rows(sinks.read_upserted(spark, output_dir)) == [
                ("2021-03", "West", n, 100 * n)
            ]
    finally:
        query.stop()

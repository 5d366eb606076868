"""End-to-end job tests covering output tables, failure recovery and idempotency."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tallyhouse.jobs import audits, full_run, listings, loading, sales
from tallyhouse.jobs.steps import Step, run_steps, build_table_step
from tallyhouse.sources.csv_format import SALES_FILES
from tallyhouse.sources.csv_records import read_records
from tallyhouse.sources.warehouse import Warehouse
from tests import samples
from tests.compare import as_multiset, data_files, collect_rows
from tests.samples import LISTING_HEADER, SALES_HEADER, listing_record, sales_record


@pytest.fixture
def sales_dir(tmp_path):
    """Write sales CSV files with four valid records and three deliberately invalid ones."""
    files = {
        "a.csv": [
            SALES_HEADER,
            sales_record(),
            sales_record(),
            "",
            sales_record(sales="tbd"),
        ],
        "b.csv": [
            SALES_HEADER,
            sales_record(
                line_id=2, order_id="o2", city="Oslo", region="East", sales=2000
            ),
            "3,o3",
            sales_record(
                line_id=4, order_id="o4", customer_id="c2", customer_name="Zoé", sales=7
            ),
        ],
    }
    return samples.write_csv_files(tmp_path / "sales", files, "latin1")


@pytest.fixture
def listings_dir(tmp_path):
    """Write listing CSV files with nine valid records and a deliberately truncated one.

    The valid records include one duplicate and one missing value.
    """
    files = {
        "a.csv": [
            LISTING_HEADER,
            *(listing_record(product_id=n) for n in (9, 8, 7, 7, 6)),
            "5,mug",
        ],
        "b.csv": [
            LISTING_HEADER,
            *(
                listing_record(product_id=n, description="two\nlines")
                for n in (1, 2, 3)
            ),
            listing_record(product_id=4, final_price="N/A"),
        ],
    }
    return samples.write_csv_files(tmp_path / "listings", files)


def row_counts(warehouse):
    return {name: warehouse.table(name).count() for name in warehouse.table_names()}


def test_load_overwrites_existing_table_and_counts_all_records(
    spark, warehouse, sales_dir
):
    warehouse.replace("lines", spark.range(9))
    for _ in range(2):
        counts = loading.load_files(warehouse, sales_dir, "lines", SALES_FILES)
        assert counts == loading.LoadCounts(accepted=4, empty=1, malformed=2)
        loaded_df = spark.table(f"{warehouse.database}.lines")
        assert (loaded_df.schema, loaded_df.count()) == (SALES_FILES.schema, 4)
    rejected_rows = loading.rejected_records(warehouse, "lines").collect()
    assert sorted((Path(name).name, *rest) for name, *rest in rejected_rows) == [
        ("a.csv", 3, "empty", ""),
        ("a.csv", 4, "bad_number", sales_record(sales="tbd")),
        ("b.csv", 2, "bad_shape", "3,o3"),
    ]


def test_failed_write_leaves_no_readable_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 90).isNull()
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.replace("numbers", failing_df)
    with pytest.raises(LookupError):
        warehouse.table("numbers")
    assert warehouse.replace("numbers", spark.range(5)).count() == 5


def test_tables_are_discovered_without_catalog_entries(spark, warehouse):
    warehouse.replace("numbers", spark.range(4))
    reopened = Warehouse(spark, warehouse.folder.path(), f"{warehouse.database}_later")
    assert collect_rows(reopened.sql("SELECT sum(id) FROM numbers")) == [(6,)]
    assert spark.catalog.currentDatabase() == "default"


def test_warehouses_sharing_a_database_read_their_own_tables(
    spark, warehouse, tmp_path
):
    other = Warehouse(spark, str(tmp_path / "other"), warehouse.database)
    warehouse.replace("numbers", spark.range(1))
    other.replace("numbers", spark.range(2))
    assert (warehouse.table("numbers").count(), other.table("numbers").count()) == (
        1,
        2,
    )


def test_replace_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_replace_rejects_query_that_reads_target_table(spark, warehouse):
    numbers_df = warehouse.replace("numbers", spark.range(4))
    with pytest.raises(ValueError, match="reads"):
        warehouse.replace("numbers", numbers_df.filter("id > 1"))
    assert warehouse.table("numbers").count() == 4


def test_failed_step_blocks_only_downstream_steps(spark, warehouse):
    steps = [
        Step("numbers", lambda wh: wh.replace("numbers", spark.range(3))),
        build_table_step("broken", "numbers", lambda df: df.select("no_such_column")),
        build_table_step("dependent", "broken", lambda df: df),
        build_table_step("independent", "numbers", lambda df: df),
    ]
    with pytest.raises(PySparkException, match="no_such_column"):
        run_steps(warehouse, steps)
    assert warehouse.table_names() == ["independent", "numbers"]


def test_explore_previews_rows_in_file_order(warehouse, listings_dir):
    listings.explore(warehouse, listings_dir)
    assert collect_rows(warehouse.table("listing_shape")) == [(9, 9)]
    preview = warehouse.table("listing_preview").orderBy("side", "position").collect()
    assert [row.product_id for row in preview] == [9, 8, 7, 7, 6, 6, 1, 2, 3, 4]


def test_clean_is_idempotent_and_reports_missing_values_and_duplicates(
    warehouse, listings_dir
):
    first_run = as_multiset(listings.clean(warehouse, listings_dir))
    assert as_multiset(listings.clean(warehouse, listings_dir)) == first_run
    assert collect_rows(warehouse.table("listing_row_counts")) == [(9, 8)]
    missing_counts_df = warehouse.table("listing_gaps").filter("n_missing > 0")
    assert collect_rows(missing_counts_df) == [("final_price", 1, 0)]
    assert (
        loading.rejected_records(warehouse, listings.RAW_TABLE).first().record
        == "5,mug"
    )


def test_run_all_resumes_interrupted_run_and_skips_up_to_date_tables(
    spark, warehouse, listings_dir, sales_dir
):
    full_run.run_all(warehouse, listings_dir, sales_dir, stop_after="dim_customers")
    assert warehouse.has_table("dim_customers") and not warehouse.has_table(
        "dim_orders"
    )
    dim_customers_files = data_files(warehouse.path("dim_customers"))
    # Simulate the partial output of a run that crashed mid-write.
    spark.range(3).write.parquet(warehouse.path("dim_orders"))

    resumed = Warehouse(spark, warehouse.folder.path(), f"{warehouse.database}_resumed")
    full_run.run_all(resumed, listings_dir, sales_dir)
    assert data_files(warehouse.path("dim_customers")) == dim_customers_files
    assert row_counts(resumed) == {
        **{
            "raw_listings": 9,
            "listing_fill_values": 1,
            "listing_gaps": 9,
            "listing_row_counts": 1,
        },
        **{"raw_lines": 4, "dim_customers": 3, "dim_orders": 3, "dim_products": 1},
        **{"dim_customers_sample": 3, "dim_orders_sample": 3, "dim_products_sample": 1},
        **{
            "sales_report": 17,
            "line_columns": 18,
            "line_sample": 4,
            "repeated_orders": 1,
        },
        **{"west_lines": 3, "technology_lines": 4, "large_lines": 1},
        **{"customer_analysis": 2, "name_ranking": 2, "top_ranked_names": 2},
        **{"lines_above_average": 1, "top_lines": 2, "line_sequence": 4},
    }

    files_before_rerun = data_files(warehouse.folder.path())
    full_run.run_all(resumed, listings_dir, sales_dir)
    assert data_files(warehouse.folder.path()) == files_before_rerun

    samples.write_csv_files(
        sales_dir, {"c.csv": [SALES_HEADER, sales_record(customer_id="c9")]}
    )
    full_run.run_all(resumed, listings_dir, sales_dir, stop_after="dim_customers")
    assert resumed.table("dim_customers").count() == 4


def test_rebuild_dimensions_is_idempotent(warehouse, sales_dir):
    expected = [
        ("raw_lines", 4, 3, 1),
        ("dim_customers", 3, 2, 1),
        ("dim_orders", 3, 3, 0),
        ("dim_products", 1, 1, 0),
    ]
    for _ in range(2):
        assert as_multiset(
            sales.rebuild_dimensions(warehouse, sales_dir)
        ) == as_multiset(expected)


def test_sales_audit_persists_rejected_records(spark, warehouse, sales_dir):
    audit_df = audits.audit_sales_records(
        warehouse, read_records(spark, sales_dir, "latin1", 18)
    )
    counts = collect_rows(audit_df.orderBy("file_name").drop("file_name"))
    assert counts == [(4, 1, 0, 1, 2, 200), (3, 0, 1, 0, 2, 2007)]
    rejected_records = {
        row.record for row in warehouse.table("rejected_records").collect()
    }
    assert rejected_records == {"", "3,o3", sales_record(sales="tbd")}


def test_union_of_valid_and_quarantined_lines_equals_input(spark, warehouse):
    valid_rows = [
        samples.make_line(),
        samples.make_line(),
        samples.make_line(customer_name="", sales=-1),
    ]
    lines_df = samples.lines_frame(
        spark, [*valid_rows, samples.make_line(sales=None, order_date="pending")]
    )
    for _ in range(2):
        quarantined_df = audits.validate_lines(warehouse, lines_df)
    assert collect_rows(quarantined_df.drop(*lines_df.columns)) == [
        (False, False, True, True)
    ]
    valid_df = warehouse.table("valid_lines")
    assert as_multiset(valid_df) + as_multiset(
        quarantined_df.select(lines_df.columns)
    ) == as_multiset(lines_df)

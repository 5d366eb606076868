"""Tests for incrementally maintained tables: monthly loads, corrections and customer upserts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    concat,
    count,
    expr,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.analysis.dimensions import dimension
from tallyhouse.jobs import customer_table, line_table, monthly_table, star_schema
from tallyhouse.operators import skew
from tallyhouse.sources import mergeable
from tallyhouse.sources.mergeable import MergeableTable
from tests.compare import (
    as_multiset,
    data_files,
    get_physical_plan,
    collect_rows,
    shuffled_by,
)
from tests.samples import make_delete, make_frame, make_line, lines_frame, make_upsert


@pytest.fixture
def table(spark, tmp_path):
    return MergeableTable(spark, str(tmp_path / "table"))


@pytest.fixture
def compacting(monkeypatch):
    """Remove the minimum row threshold so that small merges can trigger compaction."""
    monkeypatch.setattr(mergeable, "MIN_ROWS_TO_COMPACT", 0)


def test_monthly_delivery_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    path = str(tmp_path / "lines")
    first = [make_line(order_date="1/5/2021"), make_line(order_date="2/5/2021")]
    late = [
        make_line(order_date="2/5/2021"),
        make_line(order_date="2/5/2021"),
        make_line(order_date="pending"),
    ]
    monthly_table.add_delivery(lines_frame(spark, first), path, "first")
    initial_files = data_files(path)
    for _ in range(2):
        monthly_table.add_delivery(lines_frame(spark, late), path, "late")

    assert initial_files <= data_files(path)
    monthly_counts = monthly_table.read(spark, path).groupBy("month").count()
    assert dict(monthly_counts.collect()) == {"2021-01": 1, "2021-02": 3, None: 1}


def test_compaction_rewrites_only_affected_buckets(spark, table, compacting):
    table.create(spark.range(40), "id div 10")
    files_before = set(table.read().inputFiles())
    table.merge(spark.range(10, 21), ["id"], resolve=lambda df: df.limit(0))

    assert sorted(collect_rows(table.read())) == [
        (n,) for n in (*range(10), *range(21, 40))
    ]
    rewritten_files = files_before - set(table.read().inputFiles())
    assert {path.split("/")[-2] for path in rewritten_files} == {"bucket=1", "bucket=2"}
    *bucket_dirs, changes_dir = table.unused_folders()
    assert {path.split("/")[-1] for path in bucket_dirs} == {"bucket=1", "bucket=2"}
    assert "/changes/" in changes_dir


def test_small_merge_writes_only_changed_rows(spark, table):
    def make_customer_lines(ids, city):
        return lines_frame(
            spark, [make_line(customer_id=str(n), city=city) for n in ids]
        )

    customer_table.create(table, schemas.STORED_LINE, n_buckets=32)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mergeable, "MIN_ROWS_TO_COMPACT", 0)
        customer_table.upsert_customers(
            table, make_customer_lines(range(10_000), "Oslo")
        )
        files_before = data_files(table.folder.path())
        customer_table.upsert_customers(
            table, make_customer_lines(range(9_700, 10_200), "Rome")
        )

    assert len(files_before) > 32
    new_files = data_files(table.folder.path()) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 500
    city_counts = customer_table.read(table).groupBy("city").count()
    assert dict(city_counts.collect()) == {"Oslo": 9_700, "Rome": 500}


def test_repeated_small_merges_consolidate_change_folders_and_keep_latest_rows(
    spark, table
):
    table.create(spark.range(20).selectExpr("id", "-1 AS v"), "0")
    for batch_id in range(9):
        table.merge(
            spark.range(batch_id, 10).selectExpr("id", f"{batch_id} AS v"), ["id"]
        )
    assert dict(table.read().collect()) == {
        n: min(n, 8) if n < 10 else -1 for n in range(20)
    }
    assert len(table.folder.names("changes")) - len(table.unused_folders()) == 2
    with pytest.raises(ValueError, match="must be read with"):
        table.read(resolve=lambda df: df)


def test_rejects_reused_delivery_name_with_different_rows(spark, tmp_path):
    monthly_table.add_delivery(
        lines_frame(spark, [make_line()]), str(tmp_path), "first"
    )
    with pytest.raises(ValueError, match="already been delivered"):
        monthly_table.add_delivery(
            lines_frame(spark, [make_line(), make_line()]), str(tmp_path), "first"
        )


def test_star_schema_round_trips_lines_with_stable_surrogate_keys(spark, tmp_path):
    first = [
        make_line(),
        make_line(),
        make_line(city=None),
        make_line(city="", order_id=None, product_id=None),
    ]
    later = [
        make_line(city=None, line_id=2),
        *(make_line(customer_id=f"n{n}") for n in range(200)),
    ]
    path = str(tmp_path)
    key_cols = list(star_schema.KEYS.values())
    star_schema.add_delivery(lines_frame(spark, first), path, "first")
    initial_dims = {
        name: as_multiset(star_schema.read(spark, path, name))
        for name in star_schema.KEYS
    }
    for _ in range(2):
        star_schema.add_delivery(lines_frame(spark, later), path, "later")

    lines = lines_frame(spark, first + later)
    assert as_multiset(
        star_schema.read_lines(spark, path).drop(*key_cols)
    ) == as_multiset(lines)
    for name in star_schema.KEYS:
        rows = collect_rows(star_schema.read(spark, path, name))
        assert initial_dims[name] <= as_multiset(rows) and len(
            {row[0] for row in rows} - {None}
        ) == len(rows)
        assert as_multiset(row[1:] for row in rows) == as_multiset(
            dimension(lines, name)
        )


def test_star_schema_assigns_distinct_keys_on_hash_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(star_schema, "_hash", lambda columns: xxhash64(columns[0]))
    lines = lines_frame(
        spark,
        [
            make_line(),
            make_line(),
            make_line(city=None),
            make_line(product_name="other"),
        ],
    )
    star_schema.add_delivery(lines, str(tmp_path), "first")
    stored_df = star_schema.read_lines(spark, str(tmp_path))
    assert as_multiset(stored_df.drop(*star_schema.KEYS.values())) == as_multiset(lines)


def test_fact_key_lookup_does_not_shuffle_text_columns(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic 2,048-character names that do not compress.
    long_name = concat(
        *(expr(f"sha2(concat(id % 200, '-{n}'), 512)") for n in range(16))
    )
    overrides = {
        "line_id": col("id"),
        "order_id": expr("string(id)"),
        "product_name": long_name,
    }
    replicated_df = spark.range(0, 6000, 1, 1).crossJoin(
        broadcast(lines_frame(spark, [make_line()]))
    )
    with shuffled_by(spark) as metrics:
        star_schema.add_delivery(
            replicated_df.withColumns(overrides).drop("id"), str(tmp_path), "first"
        )
    assert star_schema.read(spark, str(tmp_path), star_schema.FACTS).count() == 6000
    assert 0 < metrics["bytes"] < 6000 * 2048 / 2


def test_star_schema_does_not_rescan_lines_for_each_join(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    edge_cases = [
        make_line(),
        make_line(),
        make_line(customer_id=None, order_id=None, product_id=None, city=""),
    ]
    typical_rows = [
        make_line(customer_id=f"c{n}", order_id=f"o{n}", product_id=f"p{n}")
        for n in range(47)
    ]
    source_path = str(tmp_path / "lines")
    star_path = str(tmp_path / "star")
    lines_frame(spark, (edge_cases + typical_rows) * 100).write.parquet(source_path)
    lines = spark.read.parquet(source_path)
    with shuffled_by(spark) as load_metrics:
        star_schema.add_delivery(lines, star_path, "first")
    with shuffled_by(spark) as read_metrics:
        actual = as_multiset(
            star_schema.read_lines(spark, star_path).drop(*star_schema.KEYS.values())
        )
    assert actual == as_multiset(lines)
    assert (
        0 < load_metrics["rows_read"] < 8 * 5000
        and 0 < read_metrics["rows_read"] < 5 * 5000
    )


def test_star_schema_records_empty_delivery_idempotently(spark, tmp_path):
    path = str(tmp_path)
    lines = lines_frame(spark, [make_line()])
    for _ in range(2):
        star_schema.add_delivery(lines.limit(0), path, "first")
    with pytest.raises(ValueError, match="Other rows"):
        star_schema.add_delivery(lines, path, "first")
    assert star_schema.read_lines(spark, path).isEmpty()


def test_sample_keys_aggregates_all_rows_and_captures_hot_keys_in_one_pass(spark):
    facts = spark.range(200_000).selectExpr("IF(id % 5 = 0, NULL, id) AS k")
    with shuffled_by(spark) as metrics:
        sample, aggregates = skew.sample_keys(facts, ["k"], count("k"))
    assert metrics["rows_read"] == 200_000 and aggregates == [160_000]
    null_hash = facts.filter("k IS NULL").select(xxhash64("k")).first()[0]
    shares = skew.hot_key_shares(skew.upsample_keys(sample), ["k"])
    assert shares == pytest.approx({null_hash: 0.2}, abs=0.05)


def test_hot_key_facts_are_joined_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    dim_df = spark.range(500).selectExpr("nullif(id, 0) AS k", "nullif(id, 1) AS v")
    facts = spark.range(20_000).selectExpr(
        "id", "nullif(IF(id < 600, id, id % 5), 0) AS k"
    )
    lookup = skew.Lookup(dim_df, ["k"])
    with shuffled_by(spark) as metrics:
        actual = as_multiset(lookup.join_after(facts, lambda df: df))
    assert (
        actual == as_multiset(skew.null_safe_join(facts, dim_df, ["k"]))
        and actual.total() == 19_900
    )
    assert 0 < metrics["rows"] < 5_000


def test_merge_is_correct_when_too_large_to_broadcast(spark, table, as_on_a_cluster):
    table.create(
        spark.range(900).selectExpr("least(id, 600) AS k", "'old' AS v"), "k % 3"
    )
    table.merge(spark.range(599, 602).selectExpr("id AS k", "'new' AS v"), ["k"])
    assert as_multiset(table.read()) == as_multiset(
        (k, "old" if k < 599 else "new") for k in range(602)
    )


def test_reading_single_change_batch_avoids_self_join(spark, table):
    table.create(spark.createDataFrame([(1, 0), (None, 0)], "k long, v long"), "0")
    changes = [(None, 1), (2, None), (2, None)]
    table.merge(spark.createDataFrame(changes, "k long, v long"), ["k"])
    df = table.read()
    assert "Inner" not in get_physical_plan(df) and as_multiset(df) == as_multiset(
        [(1, 0), *changes]
    )


def test_reading_many_changes_does_not_shuffle_unchanged_rows(spark, table, settings):
    def keep_max_value(df):
        return df.groupBy("id").agg(F.max("v").alias("v"))

    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    table.create(spark.range(20_000).selectExpr("id", "1 AS v"), "id % 3")
    table.merge(
        spark.range(0, 20_000, 50).selectExpr("id", "2 AS v"), ["id"], keep_max_value
    )
    with shuffled_by(spark) as metrics:
        actual = as_multiset(table.read(keep_max_value))
    assert actual == as_multiset((n, 1 if n % 50 else 2) for n in range(20_000))
    assert 0 < metrics["rows"] < 5_000


@pytest.mark.parametrize("n_cells", [1, 1000])
@pytest.mark.parametrize("step", [2, 10], ids=["compacted", "pending"])
def test_changed_key_filter_does_not_lose_rows(
    spark, table, settings, monkeypatch, compacting, n_cells, step
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    monkeypatch.setattr(skew, "MAX_FILTER_CELLS", n_cells)
    base_df = spark.range(600).selectExpr("nullif(id % 300, 0) AS k", "'old' AS v")
    table.create(base_df, mergeable.hash_buckets(["k"], 3))
    table.merge(
        spark.range(0, 400, step).selectExpr("nullif(id, 0) AS k", "'new' AS v"), ["k"]
    )
    unchanged = [(k, "old") for k in range(300) if k % step] * 2
    assert as_multiset(table.read()) == as_multiset(
        unchanged + [(k or None, "new") for k in range(0, 400, step)]
    )


def test_read_returns_latest_table_version(spark, table):
    assert not table.exists()
    for version in range(1, 19):
        table.create_empty(StructType().add(f"column_{version}", "long"), "0")
        assert table.read().columns == [f"column_{version}"]


def test_retrying_delivery_without_commit_marker_does_not_duplicate_rows(
    spark, tmp_path
):
    lines = lines_frame(spark, [make_line(), make_line()])
    monthly_table.add_delivery(lines, str(tmp_path), "first")
    (tmp_path / "_deliveries" / "first").unlink()
    monthly_table.add_delivery(lines, str(tmp_path), "first")
    assert monthly_table.read(spark, str(tmp_path)).count() == 2


def test_failed_merge_leaves_table_unchanged(spark, table, compacting):
    def resolve_with_error(df):
        return df.filter(assert_true(col("id") != 17).isNull())

    table.create(spark.range(20), "id % 4")
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.merge(spark.range(15, 30), ["id"], resolve_with_error)
    assert table.read().count() == 20


def test_merge_does_not_overwrite_concurrent_commit(spark, table, compacting):
    def resolve_with_concurrent_merge(df):
        table.merge(spark.range(5, 6), ["id"])
        return df

    table.create(spark.range(1), "id % 2")
    with pytest.raises(FileExistsError):
        table.merge(spark.range(6, 7), ["id"], resolve_with_concurrent_merge)
    assert as_multiset(table.read()) == as_multiset([(0,), (5,)])


CHANGES = [
    make_upsert(1, line_id=1, sales=11),
    make_upsert(2, line_id=2, sales=22),
    make_delete(3, line_id=3),
    make_delete(4, line_id=2),
    make_upsert(5, line_id=3, sales=33),
    make_upsert(6, line_id=1, sales=None),
    make_upsert(7, line_id=8, sales=88),
    make_delete(8, line_id=9),
]


@pytest.mark.parametrize(
    "batches",
    [
        pytest.param([CHANGES * 2], id="at once, with copies"),
        pytest.param([CHANGES[:3], CHANGES[3:]], id="in order"),
        pytest.param(
            [CHANGES[3:], CHANGES[:3], CHANGES[3:]], id="newest first and again"
        ),
    ],
)
def test_corrections_are_idempotent_and_order_independent(
    spark, table, batches, monkeypatch
):
    monkeypatch.setattr(mergeable, "MIN_ROWS_TO_COMPACT", 6)
    lines = lines_frame(spark, [make_line(line_id=n) for n in (1, 1, 2, 3, 4, 4)])
    line_table.create(table, lines, n_buckets=3, ids_per_run=2)
    for batch in batches:
        line_table.apply_corrections(
            table, make_frame(spark, batch, schemas.LINE_CORRECTION)
        )
    result = line_table.read(table).select("line_id", "sales")
    assert as_multiset(result) == as_multiset(
        [(1, None), (3, 33), (4, 100), (4, 100), (8, 88)]
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_customer_upsert_keeps_attributes_from_latest_line(spark, table, order):
    early = datetime(2021, 1, 1)
    late = datetime(2022, 1, 1)
    batches = [
        [make_line(city="Rome", loaded_at=early), make_line(customer_id=None)],
        [
            make_line(line_id=9, city=None, loaded_at=late),
            make_line(city="Oslo", loaded_at=late),
        ],
    ]
    customer_table.create(table, schemas.STORED_LINE)
    for index in order:
        customer_table.upsert_customers(table, lines_frame(spark, batches[index]))
    customers_df = customer_table.read(table)
    assert collect_rows(
        customers_df.select("customer_id", "city", "first_loaded_at", "last_loaded_at")
    ) == [("c1", None, early, late)]

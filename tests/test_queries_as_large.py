"""Test that size-dependent queries return the same rows when large-table plans are forced."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import desc, xxhash64

from tallyhouse.operators import skew
from tallyhouse.plans.catalog import named_queries
from tallyhouse.session import defaulting_to
from tests.awkward import write_edge_case_dataset
from tests.compare import assert_same_rows, collect_rows

SIZE_DEPENDENT_QUERIES = [
    "product_identity_groups",
    "customer_identity_match",
    "customer_analysis_job",
    "corrections_upsert",
    "current_customers_merge",
    "customer_history_job",
    "customer_rank_joined",
    "delivery_drift_job",
    "describe_numeric",
    "dimension_key_conflicts",
    "impute_by_category",
    "impute_category_learned",
    "impute_price_learned",
    "line_sequence",
    "products_bought_together",
    "revenue_restatement",
    "top_line_per_customer",
    "top_order_per_customer",
    "top_products_per_group",
    "top_ranked_customers",
]


def commonest_keys_are_hot(df, keys):
    counts_df = df.groupBy(xxhash64(*keys)).count().orderBy(desc("count"))
    return {key_hash: 0.1 for key_hash, _ in counts_df.take(3)}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Run each query twice and return both sets of futures, keyed by query name.

    The first run uses the default plans. The second disables lookup broadcasts and
    treats the most frequent keys as hot.
    """
    data_dir = write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))

    def run_query(name):
        return collect_rows(named_queries()[name](spark, data_dir))

    def run_all_queries():
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_query, name) for name in SIZE_DEPENDENT_QUERIES
            }

    default_futures = run_all_queries()
    no_broadcasts = defaulting_to(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "hot_key_shares", commonest_keys_are_hot)
        return default_futures, run_all_queries()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_salting_and_splitting_preserve_results(answers, name):
    default_futures, large_table_futures = answers
    assert_same_rows(large_table_futures[name].result(), default_futures[name].result())

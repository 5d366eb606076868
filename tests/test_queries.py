"""Test each named query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.catalog import get_reference_sql, named_queries
from tests import samples
from tests.awkward import write_edge_case_dataset
from tests.compare import assert_matches_sql

QUERIES = named_queries()

# Queries whose row order must also match the reference SQL.
ORDERED_QUERIES = {
    "bottom_five_customers",
    "monthly_revenue",
    "monthly_revenue_positional",
    "preview_head",
    "preview_tail",
    "sales_by_category",
    "sales_by_region",
    "top_five_customers",
    "top_ten_customers",
    "top_ten_products",
}


@pytest.fixture(scope="module")
def data_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": samples.write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Submit the selected test cases to a thread pool and yield their futures by node ID.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def check_query(data, name):
        result_df = QUERIES[name](spark, data_dirs[data])
        reference_sql = get_reference_sql(QUERIES[name])
        if reference_sql is None:
            result_df.collect()
        else:
            assert_matches_sql(
                result_df,
                reference_sql,
                data_dirs[data],
                ordered=name in ORDERED_QUERIES,
            )

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(check_query, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_reference_sql(QUERIES[name])]
)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, comparisons, data, name):
    comparisons[request.node.nodeid].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(QUERIES[name])]
)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_query_without_reference_sql_runs_on_edge_cases(
    request, comparisons, data, name
):
    comparisons[request.node.nodeid].result()

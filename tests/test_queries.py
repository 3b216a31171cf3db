"""Check each deterministic query against its reference SQL on real, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, get_physical_plan
from tierlake.queries.catalog import QUERIES

# Physical plan nodes that compare all row pairs or serialize rows to Python workers.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)

# Expected row counts on empty input for queries without reference SQL. The default is zero.
EMPTY_INPUT_ROW_COUNTS = {
    "layer_validation_report": 10,
    "approx_distinct_users": 1,
    "approx_rolling_users": 731,
    "sampled_mrr_estimate": 3,
}


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_scalable(df):
    assert not [node for node in UNSCALABLE_NODES if node in get_physical_plan(df)]


def assert_query_result(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_scalable(result)
    if reference_sql := get_reference_sql(name):
        assert_matches_sql(result, data_dir, reference_sql)
    else:
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def checked_writes():
    """Assert that every Parquet write in a batch or streaming query has a scalable plan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, checked_writes):
    """Yield futures for the selected cases, run concurrently as one case leaves most cores idle."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (dataset, name): pool.submit(
            assert_query_result, spark, request.getfixturevalue(f"{dataset}_dir"), name
        )
        for dataset, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("dataset", "name"),
    [
        (dataset, name)
        for dataset in ("small", "messy", "empty")
        for name in QUERIES
        if get_reference_sql(name) or dataset == "empty"
    ],
)
def test_query(outcomes, dataset, name):
    outcomes[dataset, name].result()

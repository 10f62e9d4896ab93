"""Test that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from patchloom.catalog import QUERIES
from patchloom.equivalent_sql import has_sql
from tests.builders import assert_matches_sql, get_query_plan


def assert_plan_scales(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
    )


def with_plan_check(write_method):
    def wrapper(writer, *args, **kwargs):
        assert_plan_scales(writer._df)
        return write_method(writer, *args, **kwargs)

    return wrapper


def check(spark, query, folder):
    result_df = query(spark, folder)
    assert_matches_sql(result_df, query, folder)
    return result_df


@pytest.fixture(scope="module")
def checks(spark, request):
    """Yield a future for each selected case. Cases run concurrently because a single one leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    # Materializing an intermediate result truncates the lineage, so also check the plan of every write.
    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                with_plan_check(getattr(DataFrameWriter, method_name)),
            )
        yield {
            (query, data): pool.submit(
                check, spark, query, request.getfixturevalue(data)
            )
            for query, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "messy_dir"])
@pytest.mark.parametrize(
    "query",
    [query for query in QUERIES if has_sql(query)],
    ids=lambda query: query.__name__,
)
def test_query_matches_equivalent_sql(checks, query, data):
    assert_plan_scales(checks[query, data].result())

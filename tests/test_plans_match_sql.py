"""Compare each plan that has an exact result with its reference SQL on typical, edge-case and empty tables.

The remaining plans, and tables with extreme timestamps, are only smoke-tested here.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from chatlake.plans.catalog import PLANS
from chatlake.plans.sql import has_statement, load_statement
from tests.awkward_data import write_int64_boundary_tables, write_tables
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def settings(spark, strained, data_root, awkward_dir, tmp_path_factory):
    return {
        "ordinary": (spark, data_root / "sf0.01"),
        "awkward": (strained, awkward_dir),
        "empty": (
            spark.newSession(),
            write_tables(tmp_path_factory.mktemp("empty"), {}),
        ),
        "extreme": (
            spark.newSession(),
            write_int64_boundary_tables(tmp_path_factory.mktemp("extreme")),
        ),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected cases concurrently, since a single plan uses only one core on small tables."""

    def run_plan(name: str, setting: str):
        session, data_dir = settings[setting]
        return PLANS[name](session, str(data_dir)).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {
            (case["name"], case["setting"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_statement, PLANS)))
@pytest.mark.parametrize("setting", ["ordinary", "awkward", "empty"])
def test_plan_matches_sql(results, settings, name, setting):
    actual = results[name, setting].result()
    with connect_duckdb(settings[setting][1]) as connection:
        expected = connection.sql(load_statement(name)).to_arrow_table()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert expected.num_rows or setting == "empty"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", [name for name in PLANS if not has_statement(name)])
@pytest.mark.parametrize("setting", ["awkward", "empty"])
def test_inexact_plan_result_is_empty_iff_input_is_empty(results, name, setting):
    assert (results[name, setting].result().num_rows == 0) == (setting == "empty")


@pytest.mark.parametrize("name", list(PLANS))
@pytest.mark.parametrize("setting", ["extreme"])
def test_plan_runs_with_extreme_timestamps(results, name, setting):
    assert results[name, setting].result().num_columns

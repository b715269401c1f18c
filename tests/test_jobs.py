"""Test every job that produces exact results against its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, sample_dir
from tillhouse.plans import refresh
from tillhouse.plans.catalogue import has_expected_sql, get_jobs

EXACT_JOBS = [name for name in get_jobs() if has_expected_sql(name)]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(
    request, spark, spread_spark, odd_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since each small job uses only one core."""
    session, data_dir = {
        "sample": (spark, sample_dir("sf0.01")),
        "odd": (spread_spark, odd_dir),
        "empty": (spark, empty_dir),
    }[request.param]
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]

    def run_and_compare(name: str) -> None:
        assert_matches_sql(get_jobs()[name](session, data_dir), name, data_dir)

    # Run refresh jobs serially because they publish under the same names.
    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            name: (serial_pool if hasattr(refresh, name) else parallel_pool).submit(
                run_and_compare, name
            )
            for name in dict.fromkeys(
                item.callspec.params["name"] for item in selected_tests
            )
        }


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()

"""Compare each job with its reference SQL, where available, on sample and edge-case data."""

import pytest

from ledgerscore.plans.catalog import JOBS
from tests.compare import assert_matches_sql, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(
        JOBS[name](spark, sample_data), get_reference_sql(name), sample_data
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_dirty_data_with_hot_key_splitting(spark, awkward_data, name):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), get_reference_sql(name), awkward_data
    )

"""Each query with reference SQL returns the same rows as that SQL."""

import pytest

from quotaflow import reference_sql
from quotaflow.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows

NAMES = sorted(reference_sql.load_all())


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(reference_sql.load(name), sf001)
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(df.collect(), expected, name)

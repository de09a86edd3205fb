"""Every job that has reference SQL returns what the SQL returns, on clean and odd data."""

import pytest

from riskspark.plans import jobs, reference_sql
from tests.compare import compare, duck_result

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, f"{name}_job")(spark, sf001).toPandas()
    expected = duck_result(sf001, reference_sql.load(name))
    assert compare(got, expected) is None


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(jobs, f"{name}_job")(spark, odd_dir).toPandas()
    expected = duck_result(odd_dir, reference_sql.load(name))
    assert compare(got, expected) is None

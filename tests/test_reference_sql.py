"""Every job that has reference SQL must return the same rows as DuckDB over the same tables."""

import pytest

from tallyframe.plans import credit_jobs, value_jobs

from .compare import assert_same, reference_sql, run_sql

SQL = reference_sql()


def job(name):
    return getattr(credit_jobs, name, None) or getattr(value_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    expected = run_sql(data_dir, SQL[name])
    assert_same(job(name)(spark, data_dir), expected)

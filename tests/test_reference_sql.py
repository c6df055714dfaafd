"""Each deterministic job equals its reference SQL statement run by DuckDB."""

import pytest

from matchlens.compare import compare, duckdb_over
from matchlens.plans import forecasts, reports, stores
from matchlens.plans.sql_files import sql_names, sql_text


def job(name):
    return next(getattr(module, name) for module in (stores, forecasts, reports) if hasattr(module, name))


@pytest.fixture(scope="module")
def connections(data_dir, odd_dir):
    cons = {"sf0.01": (data_dir, duckdb_over(data_dir))}
    if odd_dir:
        cons["odd"] = (odd_dir, duckdb_over(odd_dir))
    return cons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_job_matches_reference_sql(spark, connections, name, folder):
    if folder not in connections:
        pytest.skip("folder not present")
    path, con = connections[folder]
    problem = compare(job(name)(spark, path), con, sql_text(name))
    assert problem is None, f"{name} on {folder}: {problem}"

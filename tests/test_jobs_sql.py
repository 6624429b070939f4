"""Every job whose result is stated in SQL returns the same rows as DuckDB over the same tables."""

import pytest

import compare
from conftest import data_root
from rivulet.jobs import cars, lines, queue, sensors, streams

MODULES = (sensors, cars, lines, queue)
CASES = [(m, name) for m in MODULES for name in m.SQL]


def job(module, name):
    return getattr(module, name, None) or getattr(streams, name, None)


@pytest.fixture(scope="module", params=[("sf0.001", "7"), ("odd", None)], ids=["sf0.001-buckets", "odd"])
def target(request, spark):
    folder, buckets = request.param
    key = "spark.rivulet.scan.rowsPerBucket"
    if buckets:
        spark.conf.set(key, buckets)
    path = f"{data_root()}/{folder}"
    yield path, compare.duckdb_views(path)
    spark.conf.unset(key)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_its_sql(spark, target, module, name):
    fn = job(module, name)
    if fn is None:
        pytest.skip(f"{name} stages its own input; covered by the streaming tests")
    folder, con = target
    problem = compare.diff(fn(spark, folder), con, module.SQL[name])
    assert problem is None, problem

"""Every job with an expected-result SQL statement gives the same rows as DuckDB."""

import importlib
import pkgutil

import pytest

import stockyard.plans as plans
from compare import assert_same, duck
from conftest import data_root


def _cases():
    found = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"stockyard.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    found.append(pytest.param(mod, job, getattr(mod, name), id=job))
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("mod,job,sql", _cases())
def test_job_matches_sql(spark, folder, con, mod, job, sql):
    df = getattr(mod, job)(spark, folder)
    assert_same(df, con, sql)

"""Every query with SQL stated beside it returns what that SQL returns in DuckDB."""

import importlib
import inspect
import os

import pytest

from tests.compare import assert_same_rows, duck

MODULES = ["archive", "corpus", "digits", "rides", "trips", "posts", "stations", "lines", "keyed", "custom"]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"rivulet.plans.{mod_name}")
        for attr, value in vars(mod).items():
            if not attr.endswith("_SQL") or attr.startswith("_") or not isinstance(value, str):
                continue
            fn = getattr(mod, attr[:-4].lower(), None)
            if inspect.isfunction(fn):
                out.append(pytest.param(fn, value, id=f"{mod_name}.{fn.__name__}"))
    return out


PAIRS = _pairs()


def test_every_plan_module_has_oracles():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", PAIRS)
def test_query_matches_sql(spark, fn, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(fn(spark, data_dir), duck(data_dir), sql)

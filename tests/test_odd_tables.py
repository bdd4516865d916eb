"""Every table-folder query runs over the odd copy (nulls, repeated rows and keys)."""

import inspect
import os

import pytest

from tradewind.plans import logs, marts, orders, retrieval, signals

JOBS = [fn for mod in (orders, marts, signals, retrieval, logs)
        for name, fn in inspect.getmembers(mod, inspect.isfunction)
        if fn.__module__ == mod.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and inspect.signature(fn).return_annotation == "DataFrame"
        and all(p.default is not inspect.Parameter.empty
                for p in list(inspect.signature(fn).parameters.values())[2:])]


@pytest.fixture(scope="module")
def odd_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in JOBS])
def test_runs_on_odd_rows(spark, odd_dir, job):
    job(spark, odd_dir).collect()

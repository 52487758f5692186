"""Each job against its DuckDB SQL statement over the same Parquet tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).  Results are compared as multisets of rows, floats with a
relative tolerance.
"""

import importlib
import os

import pytest

from tests.compare import compare, duck
from tests.conftest import data_root

MODULES = ["log_reports", "consumer_reports", "trade_reports", "outbox_jobs", "payload_jobs", "stream_jobs", "recovery_reports",
           "republish_jobs", "rebalance_jobs", "state_jobs"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"topicflow.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                out.append((m, name[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", _cases())
def test_matches_duckdb_sql(spark, connections, folder, module, query):
    tables = os.path.join(data_root(), folder)
    if folder not in connections:
        connections[folder] = duck(tables)
    mod = importlib.import_module(f"topicflow.plans.{module}")
    diffs = compare(getattr(mod, query)(spark, tables), connections[folder], getattr(mod, f"{query.upper()}_SQL"),
                    rel=1e-9)
    assert not diffs, "\n".join(diffs)

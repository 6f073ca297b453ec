from __future__ import annotations

import os

import pytest

from clickstar.plans import jobs, loads
from clickstar.plans.oracles import ORACLE_SQL

from .oracle_compare import compare, duck


def job(name):
    for attr in (f"{name}_job", name):
        for module in (jobs, loads):
            found = getattr(module, attr, None)
            if found is not None and getattr(found, "__module__", "") == module.__name__:
                return found
    raise KeyError(name)


JOBS = {name: job(name) for name in ORACLE_SQL}


@pytest.fixture(scope="module")
def con(tiny):
    return duck(tiny)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, tiny, con, name):
    ok, detail = compare(JOBS[name](spark, tiny), con, ORACLE_SQL[name])
    assert ok, detail


@pytest.mark.parametrize(
    "name", ["flag_validity", "quarantine_reason_summary", "read_country_csv", "dim_product", "fact_view", "stream_star_load"]
)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    ok, detail = compare(JOBS[name](spark, odd), duck(odd), ORACLE_SQL[name])
    assert ok, detail

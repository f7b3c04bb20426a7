"""Every query with a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from runlens.plans import batch, models, streams
from runlens.plans.oracles import oracle_statements
from tests.compare import duckdb_rows, normalise, spark_rows
from tests.conftest import data_dir

ORACLES = oracle_statements()


def job(name: str):
    for module in (batch, streams, models):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, name, scale):
    tables = data_dir(scale)
    cols, rows = spark_rows(job(name)(spark, tables))
    ocols, orows = duckdb_rows(tables, ORACLES[name])
    assert cols == ocols
    got, want = normalise(rows), normalise(orows)
    assert len(got) == len(want)
    assert got == want

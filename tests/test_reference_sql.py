"""Every job with reference SQL returns the same rows as DuckDB over the same
tables, on the odd-rows folder and at a small scale."""

import pytest

from lectern import entrypoints as E
from lectern.plans.reference_sql import ORACLE_SQL
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, folder):
    d = sf_dir(folder)
    df = getattr(E, name)(spark, d)
    assert_same(df, duck(d), ORACLE_SQL[name])

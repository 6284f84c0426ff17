"""Every query with expected-result SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck, rows_of
from themetide.plans import detection, detection_sql, preparation, preparation_sql

CASES = ([(preparation, name, sql) for name, sql in preparation_sql.ORACLES.items()]
         + [(detection, name, sql) for name, sql in detection_sql.ORACLES.items()])


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_expected_sql(spark, data_dir, sub, module, name, sql):
    path = os.path.join(data_dir, sub)
    if not os.path.isdir(path):
        pytest.skip(f"no {sub} folder")
    df = getattr(module, name)(spark, path)
    cols, expected = duck(path, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same(rows_of(df), expected, name)

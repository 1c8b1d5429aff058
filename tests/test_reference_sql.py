"""Every query that has reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import os

import pytest

from helpers import duck_rows, rows_of
from voltlake.operators import reference_sql, reference_sql_names
from voltlake.plans import runs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = rows_of(getattr(runs, f"run_{name}")(spark, data_dir))
    want = duck_rows(data_dir, reference_sql(name))
    assert got == want

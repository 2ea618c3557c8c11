"""Each job with expected SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from ferryman.plans import migration, validation
from ferryman.plans.expected_sql import EXPECTED_SQL

ORDERED = {"status_value_counts", "wide_table_preview"}


def _job(name):
    for module in (migration, validation):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(_job(name)(spark, tables), tables, EXPECTED_SQL[name],
                     ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_mismatch_cells(spark, data_root, scale):
    from compare import duckdb_rows
    from ferryman.plans.expected_sql import MISMATCH_CELLS_SQL

    tables = f"{data_root}/{scale}"
    got = sorted((r.order_id, r.column_name) for r in
                 validation.column_mismatches(spark, tables).select("order_id", "column_name")
                 .collect())
    _, want = duckdb_rows(tables, MISMATCH_CELLS_SQL)
    assert got == sorted(want)

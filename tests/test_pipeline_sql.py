"""Stream, generation, storage, dimension and nightly jobs against their reference SQL."""

from __future__ import annotations

import pytest

from riskflow.plans import generation
from tests.compare import assert_same_rows_exact_in_duckdb, duckdb_over


def test_device_signal_grid_matches_reference(spark, data_dir, tmp_path):
    grid = generation.device_signal_grid(spark, data_dir)
    con = duckdb_over(data_dir)
    assert_same_rows_exact_in_duckdb(grid, con, generation.DEVICE_SIGNAL_GRID_SQL, str(tmp_path / "grid"))

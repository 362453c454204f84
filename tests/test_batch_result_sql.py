"""Every batch job with result SQL gives the same rows as DuckDB running it."""

from __future__ import annotations

import os
from inspect import signature

import pytest

from hotelpulse.plans import batch
from hotelpulse.plans.sql import available, result_sql
from tests.compare import assert_same_rows

TABLES = ("hotel_weather", "hotel_weather_drift", "landing_files")


def _tables(folder: str) -> dict[str, str]:
    return {t: f"{folder}/{t}.parquet" for t in TABLES}


@pytest.mark.parametrize("name", [n for n in available() if hasattr(batch, n)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    if scale == "odd":
        folder = os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(folder) else folder
        if not os.path.isdir(folder):
            pytest.skip("no odd-rows table folder next to the scale folders")
    job = getattr(batch, name)
    no_pause = {"delay_seconds": 0} if "delay_seconds" in signature(job).parameters else {}
    result = job(spark, folder, **no_pause)
    assert_same_rows(result, result_sql(name), _tables(folder))

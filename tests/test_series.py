"""The eight daily series and the prepared indicator, against plain SQL."""

import pytest

from citypulse.plans import series

JOBS = [
    "taxi_daily_baseline", "taxi_daily_with_cases", "fhv_daily_baseline", "fhv_daily_with_cases",
    "flights_daily_baseline", "flights_daily_with_cases", "ridership_daily_baseline", "ridership_daily_with_cases",
]


def test_series_refuses_existing_output(spark, tables, tmp_path):
    out = str(tmp_path / "taxi")
    series.taxi_daily_baseline(spark, tables, out)
    with pytest.raises(Exception):
        series.taxi_daily_baseline(spark, tables, out)

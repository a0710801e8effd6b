"""Prices before and after the reports, with expected values worked out by hand."""

import datetime

import pytest

from rentlens.plans.forecasts import backcast_prices, forecast_prices
from rentlens.plans.reports import HISTORY_COLUMNS

SCHEMA = ", ".join(f"{c} {'string' if c in ('property_type', 'area') else 'date' if c == 'time' else 'double'}" for c in HISTORY_COLUMNS)


def _row(month, price, area="North", year=2024, **changes):
    values = {"property_type": "House", "area": area, "benchmark_price": price, "time": datetime.date(year, month, 1)}
    values |= {f"{span}_change_percentage": change for span, change in changes.items()}
    return tuple(values.get(c) for c in HISTORY_COLUMNS)


def test_changes_imply_earlier_prices(spark):
    rows = [
        _row(3, 110.0, **{"1_month": 0.1, "1_year": -1.0}),  # 100 in February; a loss of everything implies nothing
        _row(4, 120.0, **{"1_month": 0.2, "3_month": 0.0}),  # 100 in March, 120 in January
        _row(5, 150.0, **{"3_month": 0.5, "10_year": 0.25}),  # 100 in February, 120 in May 2014
        _row(5, 0.0, **{"1_month": 0.5}),
    ]
    found = {(r["time"].year, r["time"].month): r for r in backcast_prices(spark.createDataFrame(rows, SCHEMA)).collect()}
    prices = {month: (r["n_reported"], r["n_implied"], r["reported_price"], r["implied_price"], r["price"]) for month, r in found.items()}
    assert prices == {
        (2014, 5): (0, 1, None, 120.0, 120.0),
        (2024, 1): (0, 1, None, 120.0, 120.0),
        (2024, 2): (0, 2, None, pytest.approx(100.0), pytest.approx(100.0)),
        (2024, 3): (1, 1, 110.0, 100.0, 110.0),
        (2024, 4): (1, 0, 120.0, None, 120.0),
        (2024, 5): (1, 0, 150.0, None, 150.0),
    }


def test_steady_growth_continues(spark):
    steady = [_row(m % 12 + 1, 100.0 * 1.01**m, year=2022 + m // 12) for m in range(30)]
    short = [_row(m, 50.0, area="South") for m in (1, 2)]
    found = forecast_prices(spark.createDataFrame(steady + short, SCHEMA)).collect()
    north = sorted((r["time"], r["forecast"], r["actual"]) for r in found if r["area"] == "North")
    assert len(north) == 12 and north[0][0] == datetime.date(2024, 1, 1) and north[-1][0] == datetime.date(2024, 12, 1)
    for i, (_, forecast, actual) in enumerate(north):
        assert forecast == pytest.approx(100 * 1.01 ** (24 + i))
        assert actual == (pytest.approx(forecast) if i < 6 else None)
    south = [r for r in found if r["area"] == "South"]
    assert len(south) == 6 and all(r["actual"] is None and r["forecast"] == pytest.approx(50.0) for r in south)

"""The generated US holiday calendar."""

from __future__ import annotations

import datetime as dt

from storecast.operators.calendar import holidays_for_years


def test_calendar_2021(spark):
    years = spark.createDataFrame([(2021, 2021)], "first_year int, last_year int")
    rows = sorted(holidays_for_years(years).collect())
    got = [(r.ds.strftime("%m-%d"), r.holiday.endswith("(observed)")) for r in rows]
    expected = [("01-01", False), ("01-18", False), ("02-15", False), ("05-31", False),
                ("06-18", True), ("06-19", False), ("07-04", False), ("07-05", True),
                ("09-06", False), ("10-11", False), ("11-11", False), ("11-25", False),
                ("12-24", True), ("12-25", False), ("12-31", True)]
    assert got == expected
    names = {r.ds: r.holiday for r in rows}
    assert names[dt.date(2021, 12, 31)] == "New Year's Day (observed)"
    assert names[dt.date(2021, 11, 25)] == "Thanksgiving"


def test_observed_day_outside_span_dropped(spark):
    # New Year's Day 2022 is a Saturday: observed on 2021-12-31, outside a 2022-only span.
    years = spark.createDataFrame([(2022, 2022)], "first_year int, last_year int")
    days = {r.ds for r in holidays_for_years(years).collect()}
    assert dt.date(2021, 12, 31) not in days
    assert dt.date(2022, 1, 1) in days
    assert all(d.year == 2022 for d in days)


def test_juneteenth_starts_2021(spark):
    years = spark.createDataFrame([(2020, 2021)], "first_year int, last_year int")
    names = {(r.ds.year, r.holiday) for r in holidays_for_years(years).collect()}
    assert (2021, "Juneteenth National Independence Day") in names
    assert (2020, "Juneteenth National Independence Day") not in names

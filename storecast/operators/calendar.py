"""US federal holiday calendar, generated in Spark from date rules.

Fixed-date holidays falling on a Saturday add the Friday before, on a Sunday
the Monday after, named ``<name> (observed)``.  Floating holidays are the n-th
or last weekday of their month.  The calendar is a tiny table (at most 16 rows
per year), so it is always safe to broadcast: business dates parse only with
four-digit years, which bounds it at 16 x 10,000 rows however wild the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed-date federal holidays: (name, month, day, first year observed).
FIXED_HOLIDAYS = (
    ("New Year's Day", 1, 1, None),
    ("Juneteenth National Independence Day", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Veterans Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
)

# Floating federal holidays: (name, month, weekday, n-th occurrence; -1 = last).
FLOATING_HOLIDAYS = (
    ("Martin Luther King Jr. Day", 1, "Mon", 3),
    ("Washington's Birthday", 2, "Mon", 3),
    ("Memorial Day", 5, "Mon", -1),
    ("Labor Day", 9, "Mon", 1),
    ("Columbus Day", 10, "Mon", 2),
    ("Thanksgiving", 11, "Thu", 4),
)

OBSERVED_SUFFIX = " (observed)"


def holiday_names() -> list[str]:
    """Every name the calendar can give, sorted: one model feature per name."""
    names = [n for n, *_ in FIXED_HOLIDAYS] + [n for n, *_ in FLOATING_HOLIDAYS]
    names += [n + OBSERVED_SUFFIX for n, *_ in FIXED_HOLIDAYS]
    return sorted(names)


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    if n > 0:
        first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
        return F.date_add(first, 7 * (n - 1))
    month_end = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(month_end, 7), weekday)


def _year_rules(year: Column) -> Column:
    """Array of (ds, holiday) structs for one year, observed days included."""
    items = []
    for name, month, day, since in FIXED_HOLIDAYS:
        d = F.make_date(year, F.lit(month), F.lit(day))
        active = F.lit(True) if since is None else (year >= F.lit(since))
        dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
        observed = (F.when(dow == 7, F.date_sub(d, 1)).when(dow == 1, F.date_add(d, 1)))
        items.append(F.when(active, F.struct(d.alias("ds"), F.lit(name).alias("holiday"))))
        items.append(F.when(active & observed.isNotNull(),
                            F.struct(observed.alias("ds"),
                                     F.lit(name + OBSERVED_SUFFIX).alias("holiday"))))
    for name, month, weekday, n in FLOATING_HOLIDAYS:
        items.append(F.struct(_nth_weekday(year, month, weekday, n).alias("ds"),
                              F.lit(name).alias("holiday")))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def holidays_for_years(years: DataFrame) -> DataFrame:
    """Calendar ``(ds, holiday)`` for a one-row frame with ``first_year`` and ``last_year``.

    Rules run for one year past ``last_year`` so that a New Year's Day observed
    on 31 December is found; days outside the span are dropped.
    """
    span = years.select(F.col("first_year").cast("int").alias("first_year"),
                        F.col("last_year").cast("int").alias("last_year"))
    per_year = span.select(
        "first_year", "last_year",
        F.explode(F.sequence(F.col("first_year"), F.col("last_year") + 1)).alias("year"))
    days = per_year.select("first_year", "last_year",
                           F.explode(_year_rules(F.col("year"))).alias("h"))
    return (days.where((F.year("h.ds") >= F.col("first_year"))
                       & (F.year("h.ds") <= F.col("last_year")))
            .select(F.col("h.ds").alias("ds"), F.col("h.holiday").alias("holiday")))


def holidays_covering(dates: DataFrame, date_col: str = "ds", extra_years: int = 1) -> DataFrame:
    """Calendar for every year from the earliest date's to ``extra_years`` past the latest."""
    years = (dates.where(F.col(date_col).isNotNull())
             .agg(F.min(F.year(date_col)).alias("first_year"),
                  (F.max(F.year(date_col)) + F.lit(extra_years)).alias("last_year"))
             .where(F.col("first_year").isNotNull()))
    return holidays_for_years(years)


def holiday_names_by_date(calendar: DataFrame) -> DataFrame:
    """``(ds, holidays)`` with the sorted names falling on each date."""
    return calendar.groupBy("ds").agg(F.sort_array(F.collect_set("holiday")).alias("holidays"))


def flag_holidays(df: DataFrame, calendar: DataFrame, date_col: str = "ds",
                  out: str = "is_holiday") -> DataFrame:
    """Add a 0/1 holiday flag; an existence test, so no row is added or lost."""
    marks = calendar.select(F.col("ds").alias("_hds")).distinct().withColumn("_hit", F.lit(1))
    joined = df.join(F.broadcast(marks), F.col(date_col) == F.col("_hds"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hit"), F.lit(0)).cast("int")).drop("_hds", "_hit")


def add_holiday_names(df: DataFrame, calendar: DataFrame, date_col: str = "ds") -> DataFrame:
    """Add ``holidays``: sorted names on the row's date, empty when none."""
    names = holiday_names_by_date(calendar).withColumnRenamed("ds", "_hds")
    joined = df.join(F.broadcast(names), F.col(date_col) == F.col("_hds"), "left")
    empty = F.array().cast("array<string>")
    return joined.withColumn("holidays", F.coalesce(F.col("holidays"), empty)).drop("_hds")

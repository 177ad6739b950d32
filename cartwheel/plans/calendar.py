"""The calendar dimension: one row per day with calendar, holiday and fiscal attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import date_key, week_of_year_sunday


def is_us_holiday(d: Column) -> Column:
    """New Year's Day, Independence Day, Christmas Day and Thanksgiving (Thursday in 22–28 November)."""
    m, day = F.month(d), F.dayofmonth(d)
    thanksgiving = (m == 11) & day.between(22, 28) & (F.dayofweek(d) == 5)
    return ((m == 1) & (day == 1)) | ((m == 7) & (day == 4)) | ((m == 12) & (day == 25)) | thanksgiving


def calendar_columns(d: Column, fiscal_start_month: int = 7) -> list[Column]:
    """The seventeen calendar attributes of date column ``d``.

    Days of the week run Monday 1 to Sunday 7. The fiscal year is named for
    the calendar year in which it ends, so with a July start July 2024
    belongs to fiscal 2025.
    """
    shifted = F.pmod(F.month(d) - fiscal_start_month, 12)
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        week_of_year_sunday(d).alias("week_of_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        is_us_holiday(d).alias("is_holiday"),
        (F.year(d) + F.when(F.month(d) >= fiscal_start_month, 1).otherwise(0)).alias("fiscal_year"),
        (F.floor(shifted / 3) + 1).cast("int").alias("fiscal_quarter"),
        (shifted + 1).cast("int").alias("fiscal_month"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_name"),
    ]


def dim_date(spark: SparkSession, start: dt.date, end: dt.date, fiscal_start_month: int = 7) -> DataFrame:
    """Days from ``start`` to ``end`` inclusive, generated by ``range`` (no recursion)."""
    days = (end - start).days + 1
    frame = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return frame.select(*calendar_columns(F.col("date"), fiscal_start_month))


def calendar_span(header: DataFrame) -> DataFrame:
    """One row: first and last day of the whole years holding any order, due or ship date."""
    lo = F.least(F.min("orderdate"), F.min("duedate"), F.min("shipdate"))
    hi = F.greatest(F.max("orderdate"), F.max("duedate"), F.max("shipdate"))
    return header.agg(
        F.to_date(F.trunc(lo, "year")).alias("start"),
        F.make_date(F.year(hi), F.lit(12), F.lit(31)).alias("end"),
    )


def dim_date_for(header: DataFrame, fiscal_start_month: int = 7) -> DataFrame:
    """The calendar covering every date of the given order headers (whole years)."""
    days = calendar_span(header).select(F.explode(F.sequence("start", "end")).alias("date"))
    return days.select(*calendar_columns(F.col("date"), fiscal_start_month))


def dim_date_summary(calendar: DataFrame) -> DataFrame:
    """Four metric/value rows: days, weekend days, holidays and distinct fiscal years."""
    agg = calendar.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if("is_weekend").cast("bigint").alias("weekend_days"),
        F.count_if("is_holiday").cast("bigint").alias("holidays"),
        F.countDistinct("fiscal_year").cast("bigint").alias("fiscal_years"),
    )
    return agg.unpivot([], ["total_days", "weekend_days", "holidays", "fiscal_years"], "metric", "value")

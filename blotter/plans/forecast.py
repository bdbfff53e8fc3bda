"""Monthly reports to expect per major offense class, with last year's forecasts to judge them by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.analysis import major_class_rows
from blotter.plans.cleansing import clean_incidents

#: How much of a forecast is the same month a year before; the rest is the average month of that year,
#: which evens out chance.
SEASON_SHARE = 0.5


def _month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def offense_forecast(clean: DataFrame) -> DataFrame:
    """Per class and month: the count and its forecast for the last 12 full months, and 12 forecasts ahead.

    Full months come before that of the latest report. Each year is forecast from the year before it alone,
    so the forecasts of past months knew nothing of them. Reports are reduced to monthly counts first.
    """
    category = "category_description"
    last = clean.agg(F.max(_month_number("report_date")) - 1).scalar()
    counts = major_class_rows(clean).groupBy(category, _month_number("report_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(24))).alias("ahead")
    grid = counts.select(category).distinct().select(category, ahead).withColumn("month", last - 12 + F.col("ahead"))
    grid = grid.withColumn("year", F.when(F.col("ahead") <= 12, 1).otherwise(2))
    # The year that each half of the forecasts rests on: 1 ends before the last 12 full months, 2 with them.
    past = counts.withColumn("year", F.floor((F.col("month") - last + 35) / 12)).where("year IN (1, 2)")
    level = past.groupBy(category, "year").agg((F.sum("n") / 12).alias("level"))
    season = counts.select(category, (F.col("month") + 12).alias("month"), F.col("n").alias("season"))
    found = grid.join(level, [category, "year"], "left").join(season, [category, "month"], "left").join(counts, [category, "month"], "left")
    found = found.fillna(0, ["n", "level", "season"])
    return found.select(
        category,
        F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("report_month"),
        F.when(F.col("year") == 1, F.col("n")).alias("reports"),
        (SEASON_SHARE * F.col("season") + (1 - SEASON_SHARE) * F.col("level")).alias("forecast"),
    )


def offense_forecast_of(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast from the cleansed dataset of ``folder``."""
    return offense_forecast(clean_incidents(spark, folder))

"""How long reports stay open, and how likely a recent one is to be cleared.

All functions take cleansed rows (see :mod:`blotter.plans.cleansing`), some with further raw
columns beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.expressions import days_between, is_cleared
from blotter.operators.spread import spread_summary
from blotter.plans.analysis import cleared_durations, major_class_rows
from blotter.session import store_table

#: Reports younger than this, counted from the latest one, are predicted; older ones teach.
RECENT_DAYS = 365
#: A group's clearance rate counts its parent's rate as so many reports of its own. Codes differ
#: widely in their rates, location types of one code hardly.
CODE_PRIOR, PLACE_PRIOR = 2, 300


def lag_by_sector(clean: DataFrame) -> DataFrame:
    """Spread of days from report to clearance per patrol sector and district."""
    return spread_summary(cleared_durations(clean), ["apd_sector", "apd_district"], "duration_days", round_mean=False)


def time_to_clear_curve(clean: DataFrame) -> DataFrame:
    """Kaplan-Meier share of major-class reports still open after each number of days.

    Reports not cleared so far count as open until the latest report date. Rows are counted per
    class and day first, so each window runs over one row per day, however many reports there are.
    """
    latest = clean.agg(F.max("report_date")).scalar()
    ended = F.when(is_cleared(), F.col("clearance_date")).otherwise(latest)
    per_day = (
        major_class_rows(clean)
        .select("category_description", days_between("report_date", ended).alias("days"), is_cleared().alias("_cleared"))
        .where(F.col("days").isNotNull())
        .groupBy("category_description", "days")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if("_cleared").alias("cleared"))
    )
    by_class = Window.partitionBy("category_description")
    from_here = by_class.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = by_class.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("_rows").over(from_here))
    share = at_risk.withColumn("share_open", F.product(1 - F.col("cleared") / F.col("at_risk")).over(so_far))
    return share.where(F.col("cleared") > 0).select(
        "category_description", "days", "at_risk", "cleared", "share_open"
    )


def clearance_prediction(clean: DataFrame) -> DataFrame:
    """Each recent report's chance of being cleared, from the rates of older reports like it.

    The rate of an offense code and location type leans on the code's rate, and that on the rate
    of all older reports, the more so the fewer reports the group has. ``clean`` also has
    ``highest_offense_code``. The chance is NULL only where there are no older reports.
    """
    latest = clean.agg(F.max("report_date")).scalar()
    rows = clean.select(
        "incident_number",
        "highest_offense_code",
        "location_type",
        is_cleared().alias("cleared"),
        (days_between("report_date", latest) < RECENT_DAYS).alias("_recent"),
    )
    known = rows.where(~F.col("_recent"))
    counts = store_table(
        known.groupBy("highest_offense_code", "location_type").agg(
            F.count(F.lit(1)).alias("_n"), F.count_if("cleared").alias("_k")
        ),
        "clearance-counts",
    )
    overall = counts.agg(F.sum("_k") / F.sum("_n")).scalar()

    def leaning(parent, prior):
        return (F.col("_k") + prior * parent) / (F.col("_n") + prior)

    codes = counts.groupBy("highest_offense_code").agg(F.sum("_k").alias("_k"), F.sum("_n").alias("_n"))
    codes = codes.select("highest_offense_code", leaning(overall, CODE_PRIOR).alias("_by_code"))
    places = counts.join(codes, "highest_offense_code").select(
        "highest_offense_code", "location_type", leaning(F.col("_by_code"), PLACE_PRIOR).alias("_by_place")
    )
    return (
        rows.where("_recent")
        .join(codes, "highest_offense_code", "left")
        .join(places, ["highest_offense_code", "location_type"], "left")
        .select("incident_number", "cleared", F.coalesce("_by_place", "_by_code", overall).alias("probability"))
    )

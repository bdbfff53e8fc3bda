"""Whether offenses of a major class recur close by within weeks, and which belong to one spate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.expressions import day_number
from blotter.operators.components import connected_components
from blotter.operators.neighbours import near_pairs
from blotter.session import store_table
from blotter.sources.tables import read_incidents

#: Upper ends of the distance bands (in the units of the planar coordinates) and of the day bands.
DISTANCES, DAYS = [0, 500, 1000, 2000], [7, 14, 28]
#: Offenses at most so far and so many days apart belong to one series.
SERIES_REACH, SERIES_DAYS = 500, 7

EVENT = ["category_description", "incident_number", "occurred_date", "x_coordinate", "y_coordinate"]


def located_events(raw: DataFrame) -> DataFrame:
    """Distinct events: reports with class, date and finite coordinates other than the origin."""
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    endless = F.lit(float("inf"))  # NaN compares as greater still
    known = reduce(Column.__and__, (F.col(c).isNotNull() for c in EVENT))
    return raw.where(known & (F.abs(x) < endless) & (F.abs(y) < endless) & ((x != 0) | (y != 0))).select(*EVENT).distinct()


def _points(events: DataFrame) -> DataFrame:
    """Events counted per class, place and day: however many there are, no more than places times days."""
    keys = ["category_description", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y")]
    return events.groupBy(*keys, day_number("occurred_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def _band(value: Column, ends: list[int]) -> Column:
    return F.coalesce(*(F.when(value <= end, end) for end in ends))


def _distance() -> Column:
    dx, dy = F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y")
    return F.sqrt(dx * dx + dy * dy)


def near_repeat_pairs(raw: DataFrame) -> DataFrame:
    """Pairs of events of one class per distance and day band, beside the number expected by chance.

    By chance, distance and days apart would be independent, so the expected number follows from the pairs
    in the distance band at any time and those in the day band at any distance. Pairs are never listed
    one by one: events are counted per place and day, and two counts make their product of pairs.
    """
    points = store_table(_points(located_events(raw)), "events-per-place-and-day")
    category, both = "category_description", F.col("a_n") * F.col("b_n")
    same = (F.col("n") * (F.col("n") - 1) / 2).cast("long")
    distance, days = _band(_distance(), DISTANCES).alias("max_distance"), F.abs(F.col("a_day") - F.col("b_day"))

    near = near_pairs(points, [category], {"x": DISTANCES[-1], "y": DISTANCES[-1], "day": DAYS[-1]})
    near = near.select(F.col(f"a_{category}").alias(category), distance, _band(days, DAYS).alias("max_days"), both.alias("pairs"))
    near = near.unionByName(points.select(category, F.lit(0).alias("max_distance"), F.lit(DAYS[0]).alias("max_days"), same.alias("pairs")))
    near = near.groupBy(category, "max_distance", "max_days").agg(F.sum("pairs").alias("pairs"))

    places = points.groupBy(category, "x", "y").agg(F.sum("n").alias("n"))
    apart = near_pairs(places, [category], {"x": DISTANCES[-1], "y": DISTANCES[-1]})
    apart = apart.select(F.col(f"a_{category}").alias(category), distance, both.alias("pairs"))
    apart = apart.unionByName(places.select(category, F.lit(0).alias("max_distance"), same.alias("pairs")))
    apart = apart.groupBy(category, "max_distance").agg(F.sum("pairs").alias("_any_days"))

    per_day = points.groupBy(category, "day").agg(F.sum("n").alias("n"))
    later = per_day.select(category, F.col("n").alias("m"), F.explode(F.sequence(F.lit(1), F.lit(DAYS[-1]))).alias("gap"), (F.col("day") - F.col("gap")).alias("day"))
    between = per_day.join(later.hint("merge"), [category, "day"]).select(category, _band(F.col("gap"), DAYS).alias("max_days"), (F.col("n") * F.col("m")).alias("pairs"))
    between = between.unionByName(per_day.select(category, F.lit(DAYS[0]).alias("max_days"), same.alias("pairs")))
    between = between.groupBy(category, "max_days").agg(F.sum("pairs").alias("_any_distance"))

    total = points.groupBy(category).agg(F.sum("n").alias("n")).where("n > 1").select(category, same.cast("double").alias("_all"))
    bands = F.explode(F.array(*(F.struct(F.lit(r).alias("max_distance"), F.lit(d).alias("max_days")) for r in DISTANCES for d in DAYS)))
    grid = total.withColumn("_band", bands).select(category, "_all", "_band.*")
    found = grid.join(near, [category, "max_distance", "max_days"], "left")
    found = found.join(apart, [category, "max_distance"], "left").join(between, [category, "max_days"], "left")
    found = found.fillna(0, ["pairs", "_any_days", "_any_distance"])
    expected = F.col("_any_days").cast("double") * F.col("_any_distance") / F.col("_all")
    return found.select(category, "max_distance", "max_days", "pairs", expected.alias("expected_pairs"))


def near_repeat_series(raw: DataFrame) -> DataFrame:
    """Events linked by closeness in space and time, directly or through others, and their series.

    Events at one place and day are linked in any case and stand as one point, so links grow with places
    and days. ``series_id`` tells series apart and has no other meaning.
    """
    category = "category_description"
    events = store_table(located_events(raw), "located-events")
    points = store_table(_points(events).withColumn("id", F.monotonically_increasing_id()), "events-per-place-and-day")
    links = near_pairs(points.drop("n"), [category], {"x": SERIES_REACH, "y": SERIES_REACH, "day": SERIES_DAYS})
    members = connected_components(links.where(_distance() <= SERIES_REACH).select("a_id", "b_id"))
    series = points.join(members.toDF("id", "series_id").hint("merge"), "id", "left").where("series_id IS NOT NULL OR n > 1")
    series = store_table(series.withColumn("series_id", F.coalesce("series_id", "id")), "points-of-series")
    day = lambda d: F.date_add(F.lit("1970-01-01").cast("date"), d.cast("int"))
    about = series.groupBy("series_id").agg(
        F.sum("n").alias("events"), day(F.min("day")).alias("first_date"), day(F.max("day")).alias("last_date")
    )
    keyed = events.select("*", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), day_number("occurred_date").alias("day"))
    # Points grow with the reports, and their stored size tells little of their size in memory: never broadcast.
    found = keyed.join(series.drop("n", "id").hint("merge"), [category, "x", "y", "day"]).join(about.hint("merge"), "series_id")
    return found.select(*EVENT, "series_id", "events", "first_date", "last_date")


# Named jobs over a data folder, and reference SQL (DuckDB) that compares every two events.


def near_repeat_pairs_of(spark: SparkSession, folder: str) -> DataFrame:
    return near_repeat_pairs(read_incidents(spark, folder))


def near_repeat_series_of(spark: SparkSession, folder: str) -> DataFrame:
    return near_repeat_series(read_incidents(spark, folder))


NEAR_REPEAT_PAIRS_SQL = """
WITH events AS (
    SELECT DISTINCT incident_number AS i, category_description AS c, occurred_date AS d, x_coordinate AS x, y_coordinate AS y
    FROM incident_reports
    WHERE category_description IS NOT NULL AND occurred_date IS NOT NULL AND isfinite(x_coordinate)
      AND isfinite(y_coordinate) AND (x_coordinate <> 0 OR y_coordinate <> 0)
), numbered AS (SELECT *, row_number() OVER () AS r FROM events
), pairs AS (
    SELECT a.c, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS far, abs(date_diff('day', a.d, b.d)) AS days
    FROM numbered a JOIN numbered b ON a.c = b.c AND a.r < b.r
), banded AS (
    SELECT c, CASE WHEN far = 0 THEN 0 WHEN far <= 500 THEN 500 WHEN far <= 1000 THEN 1000 WHEN far <= 2000 THEN 2000 END AS r,
           CASE WHEN days <= 7 THEN 7 WHEN days <= 14 THEN 14 WHEN days <= 28 THEN 28 END AS t, count(*) AS n
    FROM pairs GROUP BY ALL)
SELECT c AS category_description, CAST(r.v AS INTEGER) AS max_distance, CAST(t.v AS INTEGER) AS max_days,
       CAST(coalesce(sum(n) FILTER (banded.r = r.v AND banded.t = t.v), 0) AS BIGINT) AS pairs,
       CAST(coalesce(sum(n) FILTER (banded.r = r.v), 0) AS DOUBLE) * coalesce(sum(n) FILTER (banded.t = t.v), 0) / sum(n)
           AS expected_pairs
FROM banded, (VALUES (0), (500), (1000), (2000)) r(v), (VALUES (7), (14), (28)) t(v) GROUP BY c, r.v, t.v"""

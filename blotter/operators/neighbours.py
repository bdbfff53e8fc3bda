"""Pairs of points that lie close together on several axes."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import store_table

#: Points of one grid cell that a single task compares with the cell's surroundings.
ROWS_PER_TASK = 5000


def near_pairs(points: DataFrame, keys: list[str], reach: dict[str, int], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Every two points with equal ``keys`` that are at most ``reach`` apart on each axis, once.

    ``points`` is distinct in keys and axes together, which are numbers without NULLs. The result has all
    columns of both points, prefixed ``a_`` and ``b_``. Points meet in the cells of a grid as wide as the
    reach: each stays in its own and is copied into half of the cells around it, so no pair comes twice.
    A cell with many points is split over several tasks, which all get the copies. Both sides are shuffled:
    Spark's size estimate leaves the copies out, so it would broadcast far more than it expects to.
    """
    cells = [f"_cell_{axis}" for axis in reach]
    placed = points.select("*", *(F.floor(F.col(axis) / width).alias(c) for (axis, width), c in zip(reach.items(), cells)))
    placed = store_table(placed, "placed-points")
    pieces = F.ceil(F.col("count") / rows_per_task).alias("_pieces")
    crowded = placed.groupBy(*keys, *cells).count().where(F.col("count") > rows_per_task).select(*keys, *cells, pieces)
    crowded = store_table(crowded, "crowded-cells")

    def side(rows: DataFrame, name: str) -> DataFrame:
        own = F.struct(*points.columns).alias(name)
        return rows.select(*keys, *cells, own, *(c for c in ("_behind",) if c in rows.columns)).join(crowded, [*keys, *cells], "left")

    steps = [s for s in itertools.product((-1, 0, 1), repeat=len(cells)) if s >= (0,) * len(cells)]
    step = F.explode(F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(s, cells))) for s in steps)))
    copied = placed.withColumn("_step", step).withColumn("_behind", F.greatest(*(F.abs(f"_step.{c}") for c in cells)) > 0)
    copied = copied.withColumns({c: F.col(c) + F.col(f"_step.{c}") for c in cells})
    left, right = side(placed, "a"), side(copied, "b")
    left = left.withColumn("_piece", F.pmod(F.xxhash64("a"), F.coalesce("_pieces", F.lit(1)))).drop("_pieces")
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_pieces", F.lit(1)) - 1))
    right = right.withColumn("_piece", each).drop("_pieces")
    axes = lambda name: F.struct(*(F.col(f"{name}.{axis}") for axis in reach))
    close = F.col("_behind") | (axes("a") < axes("b"))
    for axis, width in reach.items():
        close &= F.abs(F.col(f"a.{axis}") - F.col(f"b.{axis}")) <= width
    named = [F.col(f"{name}.{c}").alias(f"{name}_{c}") for name in "ab" for c in points.columns]
    return left.join(right.hint("merge"), [*keys, *cells, "_piece"]).where(close).select(*named)

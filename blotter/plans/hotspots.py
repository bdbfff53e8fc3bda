"""Where major offense classes concentrate on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import store_table

#: Side of a square grid cell, in the units of the planar coordinates.
CELL_SIDE = 1000


def _around(cells: DataFrame) -> DataFrame:
    """Each row once for its own cell and once for each of the eight cells around it."""
    steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)))
    moved = cells.withColumn("_step", F.explode(steps))
    return moved.withColumns(
        {"cell_x": F.col("cell_x") + F.col("_step.x"), "cell_y": F.col("cell_y") + F.col("_step.y")}
    ).drop("_step")


def hotspot_grid(raw: DataFrame) -> DataFrame:
    """Incidents per grid cell and offense class, with the Getis-Ord Gi* score of the cell's surroundings.

    The grid is every cell with a located report of any kind; classes absent from a cell count 0
    there. Reports without finite coordinates, or at the origin, are not located. Reports are
    reduced to counts per cell first; all later steps grow with the map, not with the reports.
    """
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    endless = F.lit(float("inf"))  # NaN compares as greater still
    located = raw.where((F.abs(x) < endless) & (F.abs(y) < endless) & ((x != 0) | (y != 0)))
    counts = store_table(
        located.groupBy(
            "category_description",
            F.floor(x / CELL_SIDE).alias("cell_x"),
            F.floor(y / CELL_SIDE).alias("cell_y"),
        ).agg(F.count(F.lit(1)).alias("incidents")),
        "cell-counts",
    )
    cell = ["cell_x", "cell_y"]
    grid = counts.select(*cell).distinct()
    known = counts.where(F.col("category_description").isNotNull())
    classes = known.agg(F.collect_set("category_description")).scalar()
    sizes = _around(grid).groupBy(*cell).agg(F.count(F.lit(1)).alias("k"))
    nearby = _around(known).groupBy("category_description", *cell).agg(F.sum("incidents").alias("t"))
    full = (
        grid.join(sizes, cell)
        .withColumn("_classes", classes)
        .withColumn("category_description", F.explode("_classes"))
        .drop("_classes")
        .join(known, ["category_description", *cell], "left")
        .join(nearby, ["category_description", *cell], "left")
        .fillna(0, ["incidents", "t"])
    )
    spread = full.groupBy("category_description").agg(
        F.count(F.lit(1)).alias("n"), F.avg("incidents").alias("m"), F.stddev_pop("incidents").alias("s")
    )
    n, k = F.col("n"), F.col("k")
    scale = F.col("s") * F.sqrt(F.try_divide((n * k - k * k).cast("double"), (n - 1).cast("double")))
    return full.join(spread, "category_description").select(
        "category_description", *cell, "incidents", F.try_divide(F.col("t") - k * F.col("m"), scale).alias("gi_star")
    )

"""Order and sliding frames over series too long for one task.

A window without a partition sends all rows to a single task. Here the series is cut into ranges that
separate tasks sort. What a range needs of its neighbours is either one number (the rows before it) or
the few rows that reach into its frames, which are copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import store_table


def with_position(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` with each row's place from 0 in ``order``; ties are numbered as they come."""
    at = F.monotonically_increasing_id()
    ranged = store_table(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), "sorted-ranges")
    part = F.shiftright("_at", 33)
    before, offsets = 0, []
    for number, count in sorted(map(tuple, ranged.groupBy(part).count().collect())):
        offsets.append((number, before))
        before += count
    frame = df.sparkSession.createDataFrame(offsets, "_part long, _before long")
    placed = ranged.join(F.broadcast(frame), part == F.col("_part"))
    return placed.withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).select(*df.columns, name)


def sliding_sum(df: DataFrame, at: str, value: str, before: int, after: int, name: str, slice_width: int) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows whose ``at`` is from ``before`` below to ``after`` above its own.

    ``at`` is a whole number, never NULL. The series is cut into slices of ``slice_width``, one window each. A
    row is copied into the other slices whose frames reach it, which are few while the slices are wider
    than the frame. Rows with equal ``at`` count in each other's frames.
    """
    own = F.floor(F.col(at) / slice_width)
    reached = F.sequence(F.floor((F.col(at) - after) / slice_width), F.floor((F.col(at) + before) / slice_width))
    copied = df.withColumn("_slice", F.explode(reached))
    frame = Window.partitionBy("_slice").orderBy(at).rangeBetween(-before, after)
    summed = copied.withColumn(name, F.sum(value).over(frame))
    return summed.where(F.col("_slice") == own).drop("_slice")

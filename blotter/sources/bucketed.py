"""Tables stored in buckets of a join key, so that joins and counts by this key move no rows.

A key with more rows than one task should take is spread over several parts. The part is a column of the
table and belongs to its bucket key, together with the key itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.session import work_folder

PART = "key_part"


def write_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Store ``df``, which has a :data:`PART`, in ``buckets`` files by key and part, and read it back.

    The table gets a new name in the session's catalog, which knows its buckets, and a new shared folder.
    """
    name = f"by_{key}_{uuid.uuid4().hex}"
    rows = df.repartition(buckets, key, PART).write.format("parquet").bucketBy(buckets, key, PART).sortBy(key, PART)
    rows.option("path", work_folder(df.sparkSession, name)).saveAsTable(name)
    return df.sparkSession.table(name)


def _catalog_name(path: str) -> str:
    return f"buckets_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def store_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Store ``df`` at ``path`` in ``buckets`` by ``key``, each task its own rows; :func:`open_buckets` reads them."""
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(_catalog_name(path))


def open_buckets(spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> DataFrame:
    """The table that :func:`store_buckets` left at ``path``, in this session or an earlier one."""
    name = _catalog_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)


def store_by_key(df: DataFrame, key: str, row_id: str, rows_per_task: int = 2_000_000) -> tuple[DataFrame, int]:
    """``df`` and its :data:`PART` in buckets of about ``rows_per_task`` rows, and the number of buckets.

    ``row_id`` deals the rows of a hot key over its parts. Rows without a key are dealt over all buckets.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    buckets = max(1, -(-df.count() // rows_per_task))
    # One row at most for each rows_per_task rows of the table.
    hot = counts.where(F.col("_rows") > rows_per_task).select(key, F.ceil(F.col("_rows") / rows_per_task).alias("_parts"))
    parts = F.when(F.col(key).isNull(), buckets).otherwise(F.coalesce("_parts", F.lit(1)))
    dealt = df.join(F.broadcast(hot), key, "left").withColumn(PART, F.pmod(F.xxhash64(row_id), parts).cast("int"))
    return write_buckets(dealt.select(*df.columns, PART), key, buckets), buckets


def fill_within_buckets(stored: DataFrame, key: str, value: str, buckets: int) -> DataFrame:
    """``stored`` with each missing ``value`` taken from its key's most frequent one, ties to the lowest.

    ``stored`` comes from :func:`store_by_key`. Its rows are counted and joined where they lie. Only one
    count for each key, part and value is shuffled, and the donors are stored in the same buckets.
    """
    counts = stored.where(F.col(key).isNotNull()).groupBy(key, PART, value).agg(F.count("*").alias("_n"))
    totals = counts.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.sum("_n").alias("_n"))
    best = totals.groupBy(key).agg(F.min(F.struct(-F.col("_n"), F.col(value).alias("donor"))).alias("_best"))
    lacking = counts.where(F.col(value).isNull()).select(key, PART)
    donors = write_buckets(lacking.join(best, key).select(key, PART, F.col("_best.donor").alias("_donor")), key, buckets)
    # Merging keeps large tables in place; a broadcast would copy all donors to every task.
    filled = stored.join(donors.hint("merge"), [key, PART], "left").withColumn(value, F.coalesce(value, "_donor"))
    return filled.select(*(c for c in stored.columns if c != PART))

"""Running the whole study in one go.

The cleansed working dataset is written once as a Parquet table and published as the view
``incidents_clean``; the nineteen analyses of the study then read that table instead of
repeating the repair steps, and each result set is written to its own folder (replacing
any earlier run). Rerunning after a stop rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.joins import DEFAULT_POLICY, JoinPolicy
from blotter.plans.analysis import STUDY_ANALYSES, analyse
from blotter.plans.cleansing import backfill_zips, cleanse, publish_clean
from blotter.session import work_folder
from blotter.sources.tables import read_incidents


def write_report_bundle(
    raw: DataFrame, target: str, names: list[str] | None = None, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Cleanse ``raw`` once, then write each named analysis to ``<target>/<name>``.

    Returns one row per analysis with the folder it was written to and its row count.
    """
    spark = raw.sparkSession
    root = target.rstrip("/")
    clean = publish_clean(cleanse(backfill_zips(raw, policy), policy, raw), f"{root}/incidents_clean")
    written = []
    for name in names or STUDY_ANALYSES:
        path = f"{root}/{name}"
        analyse(name, clean, raw).write.mode("overwrite").parquet(path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "analysis string, path string, rows long")


def analysis_report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen study analyses over the raw table of ``folder``, each stored as a table."""
    return write_report_bundle(read_incidents(spark, folder), work_folder(spark, "analysis_report_bundle"))

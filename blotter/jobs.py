"""Every named job of the library as a function of (spark, data folder).

A data folder holds the Parquet tables ``incident_reports``, ``export_files`` and
``offense_codes``. Raw-table checks read the stored raw table; analyses cleanse it first
(zip backfill, median clearance dates, decoding and defaults) and run over the cleansed
rows. Jobs that store tables or run streams write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import analysis as A
from blotter.plans import clearance, hotspots
from blotter.plans.cleansing import clean_incidents, cleanse
from blotter.schema import EXPORT_TABLE, INCIDENTS_TABLE, UNKNOWN_LOCATION
from blotter.sources.tables import read_incidents, table_path
from blotter.streaming import export_ingest, running_counts


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_incidents(spark, folder)


def top_offenses(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_offenses(_clean(spark, folder))


def top_location_types(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_location_types(_clean(spark, folder))


def top_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_zip_codes(_clean(spark, folder))


def clearance_reason_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.clearance_reason_share(_clean(spark, folder), read_incidents(spark, folder))


def yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    return A.yearly_change(_clean(spark, folder))


def monthly_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_moving_average(_clean(spark, folder))


def weekday_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_distribution(_clean(spark, folder))


def hour_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.hour_distribution(_clean(spark, folder))


def top_offenses_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_offenses_per_year(_clean(spark, folder))


def cleared_ratio_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.cleared_ratio_by_year(_clean(spark, folder))


def clearance_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.clearance_reason_counts(_clean(spark, folder))


def cleared_split_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.cleared_split_by_year(_clean(spark, folder))


def ucr_reason_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.ucr_reason_share(_clean(spark, folder))


def ucr_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.ucr_by_year(_clean(spark, folder))


def ucr_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    return A.ucr_by_zip(_clean(spark, folder))


def duration_top_offenses(spark: SparkSession, folder: str) -> DataFrame:
    return A.duration_top_offenses(_clean(spark, folder))


def duration_by_ucr(spark: SparkSession, folder: str) -> DataFrame:
    return A.duration_by_ucr(_clean(spark, folder))


def duration_spread_by_ucr(spark: SparkSession, folder: str) -> DataFrame:
    return A.duration_spread_by_ucr(_clean(spark, folder))


def duration_spread_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.duration_spread_by_year(_clean(spark, folder))


def yearly_change_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.yearly_change_by_category(_clean(spark, folder))


def top_offenses_per_zip(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_offenses_per_zip(_clean(spark, folder))


def cleared_ratio_by_offense(spark: SparkSession, folder: str) -> DataFrame:
    return A.cleared_ratio_by_offense(_clean(spark, folder))


def cleared_ratio_by_location_type(spark: SparkSession, folder: str) -> DataFrame:
    return A.cleared_ratio_by_location_type(_clean(spark, folder))


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_hour_matrix(_clean(spark, folder))


def monthly_cleared_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_cleared_ratio(_clean(spark, folder))


def family_violence_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.family_violence_share_by_year(_clean(spark, folder))


def report_delay_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.report_delay_by_category(_clean(spark, folder))


def duration_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return A.duration_outliers(_clean(spark, folder))


def monthly_moving_average_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_moving_average_by_category(_clean(spark, folder))


def time_to_clear_curve(spark: SparkSession, folder: str) -> DataFrame:
    return clearance.time_to_clear_curve(_clean(spark, folder))


def clearance_lag_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    # Durations need no zip, so the raw rows serve without the backfill.
    rows = cleanse(read_incidents(spark, folder), extra=["apd_sector", "apd_district"])
    return clearance.lag_by_sector(rows)


def clearance_prediction(spark: SparkSession, folder: str) -> DataFrame:
    # No imputed date or donated zip takes part, so the raw rows serve without the repairs.
    rows = read_incidents(spark, folder).where(F.col("occurred_date_time").isNotNull())
    return clearance.clearance_prediction(rows.fillna({"location_type": UNKNOWN_LOCATION}))


def hotspot_grid(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.hotspot_grid(read_incidents(spark, folder))


# Streams over the tables of a folder, run until every file present has been processed.


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return export_ingest.ingest_exports(spark, table_path(folder, EXPORT_TABLE))


def stream_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return running_counts.stream_monthly_counts(spark, table_path(folder, INCIDENTS_TABLE))


def stream_yearly_clearance(spark: SparkSession, folder: str) -> DataFrame:
    return running_counts.stream_yearly_clearance(spark, table_path(folder, INCIDENTS_TABLE))


def stream_hour_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return running_counts.stream_hour_distribution(spark, table_path(folder, INCIDENTS_TABLE))


def stream_offense_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return running_counts.stream_offense_year_counts(spark, table_path(folder, INCIDENTS_TABLE))

"""Column layouts, labels and constants of the incident tables.

The raw table holds one row per report as exported (27 columns). The cleansed working
dataset keeps 15 of them and adds a decoded clearance reason (16 columns).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw incident table, in export order.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("incident_number", T.LongType()),
    ("highest_offense_description", T.StringType()),
    ("highest_offense_code", T.IntegerType()),
    ("family_violence", T.StringType()),
    ("occurred_date_time", T.TimestampNTZType()),
    ("occurred_date", T.DateType()),
    ("occurred_time", T.IntegerType()),
    ("report_date_time", T.TimestampNTZType()),
    ("report_date", T.DateType()),
    ("report_time", T.IntegerType()),
    ("location_type", T.StringType()),
    ("address", T.StringType()),
    ("zip_code", T.IntegerType()),
    ("council_district", T.IntegerType()),
    ("apd_sector", T.StringType()),
    ("apd_district", T.StringType()),
    ("pra", T.StringType()),
    ("census_tract", T.DoubleType()),
    ("clearance_status", T.StringType()),
    ("clearance_date", T.DateType()),
    ("ucr_category", T.StringType()),
    ("category_description", T.StringType()),
    ("x_coordinate", T.DoubleType()),
    ("y_coordinate", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("location", T.StringType()),
]
RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# The cleansed working dataset, in output order.
CLEAN_COLUMNS: list[str] = [
    "incident_number",
    "highest_offense_description",
    "family_violence",
    "occurred_date",
    "occurred_date_time",
    "report_date",
    "report_date_time",
    "clearance_date",
    "clearance_status",
    "clearance_reason",
    "ucr_category",
    "category_description",
    "location_type",
    "zip_code",
    "latitude",
    "longitude",
]

# Categorical raw columns whose cardinality the quality checks report.
CATEGORICAL_COLUMNS: list[str] = [
    "highest_offense_code",
    "highest_offense_description",
    "family_violence",
    "clearance_status",
    "ucr_category",
    "category_description",
    "zip_code",
    "council_district",
    "apd_sector",
    "apd_district",
]

# Clearance status codes and the reason each one decodes to; anything else is unknown.
STATUS_REASONS: dict[str, str] = {
    "C": "Cleared by Arrest",
    "O": "Cleared by Exception",
    "N": "Not Cleared",
}
UNKNOWN_REASON = "Unknown Status"
NOT_CLEARED_CODE = "N"

# Defaults the cleansing step writes into missing text.
NO_CATEGORY = "No description"
UNKNOWN_LOCATION = "OTHER / UNKNOWN"

# The seven major offense classes: output column name and the category text it counts.
MAJOR_CLASSES: list[tuple[str, str]] = [
    ("aggravated_assault", "Aggravated Assault"),
    ("auto_theft", "Auto Theft"),
    ("burglary", "Burglary"),
    ("murder", "Murder"),
    ("rape", "Rape"),
    ("robbery", "Robbery"),
    ("theft", "Theft"),
]

# Export text formats: 12-hour timestamps and month/day/year dates, zero padding optional.
EXPORT_TIMESTAMP_FORMAT = "M/d/yyyy h:mm:ss a"
EXPORT_DATE_FORMAT = "M/d/yyyy"
EXPORT_TIMESTAMP_COLUMNS = ["occurred_date_time", "report_date_time"]
EXPORT_DATE_COLUMNS = ["occurred_date", "report_date", "clearance_date"]

# Field texts a CSV export uses for a missing value (the common dataframe-reader set).
MISSING_TOKENS: list[str] = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Table names inside a data folder.
INCIDENTS_TABLE = "incident_reports"
EXPORT_TABLE = "export_files"
OFFENSE_CODES_TABLE = "offense_codes"

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)
OFFENSE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("highest_offense_code", T.IntegerType(), True),
        T.StructField("highest_offense_description", T.StringType(), True),
        T.StructField("ucr_category", T.StringType(), True),
        T.StructField("category_description", T.StringType(), True),
    ]
)

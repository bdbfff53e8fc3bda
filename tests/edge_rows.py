"""Ten made-up incident rows covering the repair and analysis edge cases.

Columns not listed stay NULL; ``occurred_date`` is the date part of the occurrence time, or
the report date where the time is missing.
"""

from __future__ import annotations

import datetime as dt

from blotter.schema import RAW_COLUMNS, RAW_SCHEMA

D = dt.date
T = dt.datetime

# incident_number, code, description, family_violence, occurred_date_time, report_date,
# address, zip_code, clearance_status, clearance_date, ucr_category, category, location_type
EDGE_ROWS = [
    (1, 600, "THEFT", "N", T(2020, 1, 5, 0, 5), D(2020, 1, 5), "1 A ST", 78701, "C", D(2020, 1, 6), "U1", "Theft", "STREET"),
    (2, 600, "THEFT", "n", T(2020, 1, 6, 12, 5), D(2020, 1, 6), "1 A ST", None, "O", D(2020, 1, 10), "U1", "Theft", None),
    (3, 600, "THEFT", "y", None, D(2020, 1, 7), "2 B ST", 78703, "N", D(2020, 1, 13), "U1", "Theft", "STREET"),
    (4, 600, "THEFT", "Y", T(2020, 1, 8, 12, 30), D(2020, 1, 8), "2 B ST", 78702, None, D(2020, 1, 30), "U1", "Theft", "HOME"),
    (5, 600, "THEFT", "N", T(2019, 12, 31, 23, 59), D(2020, 1, 20), "2 B ST", None, "C", None, "U1", "Theft", "HOME"),
    (6, 500, "BURGLARY", "N", T(2020, 3, 8, 2, 30), D(2020, 3, 8), "3 C ST", None, "C", None, "U2", "Burglary", "HOME"),
    (7, 900, "TRESPASS", "N", T(2022, 6, 1, 8, 0), D(2022, 6, 1), None, None, "9", D(2022, 8, 14), None, None, "STREET"),
    (8, 900, "TRESPASS", "N", T(2022, 6, 2, 8, 15), D(2022, 6, 2), None, 7870, "N", None, None, None, "STREET"),
    (9, None, None, None, T(2022, 6, 3, 9, 0), D(2022, 6, 3), "4 D ST", 78704, "C", None, None, None, "HOME"),
    (10, None, None, "N", T(2022, 6, 4, 9, 30), D(2022, 6, 4), "4 D ST", 78704, "C", D(2022, 6, 4), None, None, "HOME"),
]

_GIVEN = [
    "incident_number", "highest_offense_code", "highest_offense_description", "family_violence",
    "occurred_date_time", "report_date", "address", "zip_code", "clearance_status", "clearance_date",
    "ucr_category", "category_description", "location_type",
]


def edge_frame(spark):
    rows = []
    for values in EDGE_ROWS:
        given = dict(zip(_GIVEN, values))
        given["incident_number"] = 8 if given["incident_number"] == 9 else given["incident_number"]
        occurred = given["occurred_date_time"]
        given["occurred_date"] = occurred.date() if occurred else given["report_date"]
        given["report_date_time"] = T.combine(given["report_date"], dt.time(12, 0))
        rows.append(tuple(given.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)

"""Loading raw CSV exports into the typed raw incident table.

An export is a set of CSV files, each a header line followed by data lines. They arrive
either as a table with one row per file (``file_name``, ``content``) or as a folder of
``.csv`` files; both end up as one row per file and go through the same parser, which runs
entirely in Spark expressions (no Python per row):

1. split the file text into records with a regular expression that keeps quoted line breaks
   inside their field,
2. read the header record, normalise its names (lower case, spaces and hyphens to ``_``)
   and fail on two names that collide or on a missing column,
3. split each data record into its fields, fail on a record with more fields than its header,
   and pick fields by header position, so column order may differ between files,
4. turn missing-value tokens into NULL and convert types, failing on any date or timestamp
   that does not parse.

Because every step is a stateless row expression, the same function serves batch loads and
streaming ingestion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import (
    EXPORT_DATE_COLUMNS,
    EXPORT_DATE_FORMAT,
    EXPORT_TIMESTAMP_COLUMNS,
    MISSING_TOKENS,
    RAW_FIELDS,
)

# One CSV record: runs of ordinary characters and quoted fields (which may hold line breaks
# and doubled quotes), up to an unquoted line break. Possessive quantifiers keep the match
# linear and free of deep backtracking.
RECORD_PATTERN = r'(?:[^"\r\n]++|"(?:[^"]++|"")*+")++'

# One field with the comma before it: quoted text (doubled quotes inside) or plain text.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

# 12-hour export timestamp: month/day/year hour:minute:second AM|PM, padding optional.
TIMESTAMP_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"


def normalize_header_name(name: Column) -> Column:
    """Lower-case a header and turn each space or hyphen into ``_`` (no trimming)."""
    return F.translate(F.lower(name), " -", "__")


def normalize_names(names: list[str]) -> list[str]:
    """The same header rule for column names already on the driver."""
    return [n.lower().replace(" ", "_").replace("-", "_") for n in names]


def record_fields(record: Column) -> Column:
    """The fields of one CSV record as written, quotes included; any number of them."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquoted(field: Column) -> Column:
    """A field's text: without its outer quotes, and with doubled quotes read as one."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_missing(text: Column) -> Column:
    """NULL for an empty field or a missing-value token, the text unchanged otherwise."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value.cast("string"), F.lit("NULL"))))


def timestamp_parts(text: Column) -> Column:
    """Split export timestamp text into [month, day, year, hour, minute, second, AM|PM].

    NULL unless the whole text has the export form.
    """
    return F.when(F.regexp_like(text, F.lit(TIMESTAMP_PATTERN)), F.split(text, "[/ :]"))


def timestamp_from_parts(parts: Column) -> Column:
    """Assemble a zone-free timestamp from :func:`timestamp_parts`; NULL for bad parts.

    The parts go directly into a ``timestamp_ntz``, so the wall-clock reading is kept
    whatever the session time zone (no daylight-saving gap can move it).
    """

    def part(i: int) -> Column:
        return F.element_at(parts, i).cast("int")

    hour12 = part(4)
    pm = F.upper(F.element_at(parts, 7)) == "PM"
    hour = F.when((hour12 >= 1) & (hour12 <= 12), F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0))
    return F.try_make_timestamp_ntz(part(3), part(1), part(2), hour, part(5), part(6).cast("decimal(8,6)"))


def date_from_text(text: Column) -> Column:
    """``M/D/YYYY`` text as a date; NULL for text of another form."""
    return F.when(F.regexp_like(text, F.lit(r"^\d{1,2}/\d{1,2}/\d{4}$")), F.try_to_date(text, EXPORT_DATE_FORMAT))


def checked(value: Column, text: Column, message: str) -> Column:
    """``value``, failing the query where ``text`` is present but gave no value."""
    return F.when(text.isNotNull() & value.isNull(), _fail(message, text)).otherwise(value)


# Year-first 24-hour text form of a timestamp, whole seconds.
CANONICAL_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def normalize_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rewrite timestamp columns through their year-first 24-hour text and back.

    Fractional seconds are dropped and NULL stays NULL; at whole-second precision nothing
    changes. Parsed export timestamps are already whole seconds, so the load does not need
    this step; it serves tables from other sources that carry fractions of a second.
    """
    return df.withColumns(
        {
            c: F.to_timestamp_ntz(F.date_format(c, CANONICAL_TIMESTAMP_FORMAT), F.lit(CANONICAL_TIMESTAMP_FORMAT))
            for c in columns
        }
    )


def convert_text_columns(df: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Convert the 27 text columns of a raw export to their typed form.

    Three projections, each reading the columns the previous one computed: timestamp texts
    are split into parts (one pattern match each), every typed value is computed once, and
    then each value is checked against its text. Computing a value and checking it in the
    same expression would evaluate each conversion twice. ``carried`` columns pass unchanged.
    """
    split = df.select(
        *[F.col(n) for n, _ in RAW_FIELDS],
        *carried,
        *[timestamp_parts(F.col(n)).alias(f"_parts_{n}") for n in EXPORT_TIMESTAMP_COLUMNS],
    )
    values, checks = [], []
    for name, dtype in RAW_FIELDS:
        text = F.col(name)
        if isinstance(dtype, T.StringType):
            checks.append(text.alias(name))
            continue
        if name in EXPORT_TIMESTAMP_COLUMNS:
            value, kind = timestamp_from_parts(F.col(f"_parts_{name}")), "timestamp"
        elif name in EXPORT_DATE_COLUMNS:
            value, kind = date_from_text(text), "date"
        else:
            value, kind = text.try_cast(dtype), "number"
        values.append(value.cast(dtype).alias(f"_value_{name}"))
        checks.append(checked(F.col(f"_value_{name}"), text, f"Malformed {kind} in {name}: ").alias(name))
    typed = split.select(*[F.col(n) for n, _ in RAW_FIELDS], *carried, *values)
    return typed.select(*checks, *carried)


def export_text_rows(files: DataFrame, content: str = "content", carried: Sequence[str] = ()) -> DataFrame:
    """One row per data line of every file, with the 27 raw columns still as text.

    Missing-value tokens are already NULL; nothing else is converted. Files may order their
    columns differently: fields are picked by the normalised header name. ``carried`` names
    columns of ``files`` that each line keeps, after its own.
    """
    # Each step reads the columns the previous one computed, so the file text is scanned by
    # the record pattern once and the header line is parsed once per file.
    per_file = files.select(*carried, F.regexp_extract_all(F.col(content), F.lit(RECORD_PATTERN), 0).alias("records"))
    per_file = per_file.select(*carried, "records", F.element_at(F.col("records"), 1).alias("_header_line"))
    per_file = per_file.select(*carried, "records", record_fields(F.col("_header_line")).alias("_header_fields"))
    per_file = per_file.select(
        *carried, "records", F.transform("_header_fields", lambda f: normalize_header_name(unquoted(f))).alias("header")
    )

    present = F.filter(F.col("header"), lambda h: h != "")
    clash = F.size(F.array_distinct(present)) != F.size(present)
    positions = []
    for name, _ in RAW_FIELDS:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        checked = (
            F.when(clash, _fail("Header names collide after normalisation: ", F.array_join(present, ",")))
            .when(pos == 0, _fail(f"Header lacks column {name}: ", F.array_join(present, ",")))
            .otherwise(pos)
        )
        positions.append(checked.alias(f"_pos_{name}"))

    # Header positions are computed per file in their own projection: expressions placed next
    # to a generator in one select would be evaluated again for every generated line.
    kept = [*carried, "_width", *(f"_pos_{n}" for n, _ in RAW_FIELDS)]
    per_file = per_file.select(*carried, "records", F.size("header").alias("_width"), *positions)
    lines = per_file.select(
        *kept,
        F.explode(F.slice(F.col("records"), 2, F.greatest(F.size("records") - 1, F.lit(0)))).alias("record"),
    )
    split = lines.select(*kept, "record", record_fields(F.col("record")).alias("_split"))
    surplus = F.size("_split") > F.col("_width")
    refused = _fail("Line has more fields than its header: ", F.col("record"))
    fields = split.select(*kept, F.when(surplus, refused).otherwise(F.col("_split")).alias("fields"))
    texts = fields.select(
        *[F.try_element_at(F.col("fields"), F.col(f"_pos_{n}")).alias(n) for n, _ in RAW_FIELDS], *carried
    )
    return texts.select(*[null_missing(unquoted(F.col(n))).alias(n) for n, _ in RAW_FIELDS], *carried)


def parse_export(files: DataFrame, content: str = "content", carried: Sequence[str] = ()) -> DataFrame:
    """Typed raw incident rows (27 columns, then ``carried`` ones) from export files, one per data line."""
    return convert_text_columns(export_text_rows(files, content, carried), carried)


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or glob) of CSV export files as one row per file for the parser.

    Each file is read whole, so a quoted line break never splits a record across tasks; the
    files of an export are small and many, which keeps the tasks balanced.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )

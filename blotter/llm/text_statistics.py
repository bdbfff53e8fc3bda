"""Statistics of a document's words, lines and characters, as Spark expressions.

Everything stays inside one row: no statistic shuffles text, and each is linear in its length but
for one sort of the repeated windows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import SPACES, text_or_empty

#: Marks that clutter machine-made text.
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when its text holds it again.
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What learned rules may test: shares and means that do not grow with a text's length.
RATIOS = [
    "mean_word_chars",
    "symbol_share",
    "upper_share",
    "exclamation_share",
    "digit_share",
    "distinct_word_share",
    "repeat_word_share",
    "dup_line_share",
]


def _occurrences(text: Column, characters: str) -> Column:
    """How many characters of an ASCII set the text has."""
    return (F.octet_length(text) - F.octet_length(F.translate(text, characters, ""))).cast("long")


def _share(part: str | Column, whole: str | Column) -> Column:
    part, whole = (F.col(x) if isinstance(x, str) else x for x in (part, whole))
    return F.when(whole > 0, part / whole).otherwise(0.0)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add :data:`COUNTS` (long) and :data:`RATIOS` (double) of ``text`` to every row.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage
    return. ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside 5-word windows that the text holds twice or more. NULL
    counts as the empty text, whose statistics are all zero. Columns of ``docs`` with these names
    are replaced.
    """
    docs = docs.drop(*COUNTS, *RATIOS)
    text = text_or_empty("text")
    packed = F.col("__packed")
    docs = docs.withColumns(
        {
            "__packed": F.translate(text, SPACES, ""),
            # Words and lines are only ever compared for equality, so their hashes do.
            "__words": F.transform(
                F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)
            ),
            "__lines": F.transform(
                F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != ""), lambda x: F.xxhash64(x)
            ),
        }
    )
    docs = docs.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.char_length(packed).cast("long"),
            "n_symbols": _occurrences(packed, SYMBOLS),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__upper": _occurrences(packed, string.ascii_uppercase),
            "__exclamations": _occurrences(packed, "!"),
            "__digits": _occurrences(packed, string.digits),
            "__n_lines": F.size("__lines"),
            "__distinct": F.size(F.array_distinct("__words")),
            "__windows": F.when(
                F.size("__words") > WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.size("__words") - WINDOW),
                    lambda at: F.xxhash64(*(F.get("__words", at + k) for k in range(WINDOW))),
                ),
            ),
        }
    )
    docs = docs.withColumn(
        "__sorted",
        F.when(
            F.size(F.array_distinct("__windows")) < F.size("__windows"),
            F.sort_array(
                F.transform("__windows", lambda window, at: F.struct(window.alias("window"), at.alias("at")))
            ),
        ),
    )
    pairs = F.zip_with(
        F.slice("__sorted", F.lit(1), F.size("__sorted") - 1),
        F.slice("__sorted", F.lit(2), F.size("__sorted") - 1),
        lambda x, y: F.when(x["window"] == y["window"], F.array(x["at"], y["at"])).otherwise(
            F.array().cast("array<int>")
        ),
    )
    docs = docs.withColumn("__repeated", F.sort_array(F.array_distinct(F.flatten(pairs))))
    covered = F.aggregate(
        "__repeated",
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")
        ),
        lambda seen: seen["words"],
    )
    docs = docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return docs.withColumns(
        {
            "mean_word_chars": _share("word_chars", "n_words"),
            "symbol_share": _share("n_symbols", "word_chars"),
            "upper_share": _share("__upper", "word_chars"),
            "exclamation_share": _share("__exclamations", "word_chars"),
            "digit_share": _share("__digits", "word_chars"),
            "distinct_word_share": _share("__distinct", "n_words"),
            "repeat_word_share": _share("n_repeat_words", "n_words"),
            "dup_line_share": _share("n_dup_lines", "__n_lines"),
        }
    ).drop(
        "__packed", "__words", "__lines", "__upper", "__exclamations", "__digits", "__n_lines", "__distinct",
        "__windows", "__sorted", "__repeated",
    )

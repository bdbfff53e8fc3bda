"""Find personal data, and the terms that give it away.

Addresses, card and phone numbers are found by their form. Each distinct value is a protected
entity. The other words of its documents are then weighed by how much seeing them tells about it:
the pointwise mutual information of term and entity over the whole corpus, as a share of all that
is to be known about the entity (its own information content). A term that reaches
``max_disclosure`` is as good as the entity itself and is generalised wherever it stands.

Most values stand in one text only, which proves nothing about any single pair. A term is therefore
also weighed by how much it tells about a protected value being on its line, whichever value that is:
the name of someone who gives another address each time is found so. The share of the term's documents
enters with its lower confidence bound, so a rare word that once stood beside an address is not.

All of it is Spark expressions, aggregations and joins. Terms and entities are counted first. Pairs
whose own counts rule out a high share, as with all common words, are never aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import text_or_empty
from blotter.session import store_table

# Possessive repeats and the look-behinds keep long runs of letters or digits linear. They find
# the same matches as plain repeats, since nothing that follows a run could begin inside it.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: What a text must hold for a kind to be looked for at all.
_SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
TERM = r"[\p{L}\p{N}]{3,}"
#: Stands for each character of an entity in ``__rest``. Unicode reserves it for such internal use.
COVER = "\uffff"
#: Standard deviations of the lower confidence bound: 95 % one-sided.
CONFIDENCE = 1.645
#: Largest number of counted terms or entities that is broadcast (16 bytes each); more are joined by a shuffle.
BROADCAST_COUNTS = 1_000_000


def _luhn(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(backwards, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(10, 15)
    return F.lit(True)


def _located(text: Column, pattern: str, kind: str, accept=lambda value: F.lit(True)) -> Column:
    """All matches of ``pattern`` as ``(start, kind, end, value)``, leftmost first, not overlapping.

    The text between the matches gives their places. Matches that ``accept`` refuses are dropped.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )

    def add(seen: Column, part: Column) -> Column:
        value = part["value"]
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(value), F.lit(0))
        found = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), value.alias("value")
        )
        return F.struct(
            end.alias("at"),
            F.when(value.isNotNull() & accept(value), F.concat(seen["found"], F.array(found)))
            .otherwise(seen["found"])
            .alias("found"),
        )

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda seen: seen["found"])


def find_entities(docs: DataFrame) -> DataFrame:
    """Personal data by its form: ``doc_id``, ``__text_hash``, ``entities`` and ``__rest``.

    ``__rest`` is the text with :data:`COVER` in place of the entities, so all else keeps its place.
    ``__row`` numbers the rows once the result is stored.
    """
    text = F.col("__text")
    base = docs.select("doc_id", text_or_empty("text").alias("__text"))
    for kind, pattern in PATTERNS.items():
        sign = text.contains("@") if kind == "email" else text.rlike(_SIGNS[kind])
        found = F.when(sign, _located(text, pattern, kind, lambda value, kind=kind: _valid(kind, value)))
        base = base.withColumn(f"__{kind}", F.coalesce(found, F.array()))
    base = base.withColumn("entities", F.array_sort(F.concat(*(F.col(f"__{kind}") for kind in PATTERNS))))

    def blank(seen: Column, span: Column) -> Column:
        start = F.greatest(span["start"], seen["at"])
        between = F.substring(text, seen["at"] + 1, start - seen["at"])
        return F.when(span["end"] <= seen["at"], seen).otherwise(
            F.struct(
                span["end"].alias("at"),
                F.concat(seen["text"], between, F.repeat(F.lit(COVER), span["end"] - start)).alias("text"),
            )
        )

    rest = F.aggregate(
        "entities",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        blank,
        lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))),
    )
    return base.select(
        "doc_id",
        F.xxhash64("__text").alias("__text_hash"),
        "entities",
        F.when(F.size("entities") > 0, rest).otherwise(text).alias("__rest"),
        F.monotonically_increasing_id().alias("__row"),
    )


def _terms(text: Column | str = "__rest") -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _small(counts: DataFrame) -> DataFrame:
    return F.broadcast(counts) if counts.count() <= BROADCAST_COUNTS else counts


def _texts_and_terms(found: DataFrame, min_contexts: int) -> tuple[DataFrame, DataFrame]:
    """The distinct texts with entities and their number of copies, and each term's number of documents."""
    # Copies of a text hold the same pairs, so each text is paired once and counts for all its copies.
    texts = store_table(
        found.where(F.size("entities") > 0)
        .groupBy("__text_hash")
        .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("__rest").alias("__rest")),
        "texts-with-entities",
    )
    with_term = store_table(
        found.select(F.explode(_terms()).alias("__word"))
        .groupBy(F.xxhash64("__word").alias("__term"))
        .agg(F.count("*").alias("with_term"))
        .where(F.col("with_term") >= min_contexts),
        "term-counts",
    )
    return texts, with_term


def terms_beside_entities(
    texts: DataFrame, with_term: DataFrame, documents: int, max_disclosure: float, min_contexts: int
) -> DataFrame:
    """``__term`` and ``disclosure``: the terms that tell that a protected value is on their line."""
    lines = F.filter(F.split("__rest", "\n", -1), lambda line: line.contains(COVER))
    beside = (
        texts.select("copies", F.explode(_terms(F.array_join(lines, "\n"))).alias("__word"))
        .groupBy(F.xxhash64("__word").alias("__term"))
        .agg(F.sum("copies").alias("beside"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
    )
    share, n, z = F.col("beside") / F.col("with_term"), F.col("contexts"), CONFIDENCE
    # Wilson's bound. Copies of a text add no confidence, so only different texts count as trials.
    spread = z * F.sqrt(F.greatest(F.lit(0.0), share * (1 - share)) / n + z * z / (4 * n * n))
    bound = (share + z * z / (2 * n) - spread) / (1 + z * z / n)
    with_entity = texts.agg(F.sum("copies")).first()[0] or 0
    known = math.log2(documents / with_entity) if with_entity else 0.0
    disclosure = 1 + F.log2(bound) / known if known else F.lit(0.0)
    return (
        beside.join(_small(with_term), "__term")
        .select("__term", disclosure.alias("disclosure"))
        .where(F.col("disclosure") >= max_disclosure)
    )


def disclosing_terms(
    texts: DataFrame, with_term: DataFrame, documents: int, max_disclosure: float, min_contexts: int
) -> DataFrame:
    """``entity``, ``__term`` (the term's hash) and ``disclosure``: the terms that give an entity away.

    Term and entity count as seen together if one document holds both, however far apart. Pairs seen in
    fewer than ``min_contexts`` different texts are left alone, since copies of one text prove nothing.
    """
    entities = F.array_distinct(F.transform("entities", lambda s: F.xxhash64(s["kind"], s["value"])))
    with_entity = store_table(
        texts.select("copies", F.explode(entities).alias("entity"))
        .groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
        .drop("contexts"),
        "entity-counts",
    )
    known = F.log2(F.lit(documents) / F.col("with_entity"))

    def disclosure(both: str) -> Column:
        told = known + F.log2(F.least(F.lit(1.0), F.col(both) / F.col("with_term")))
        return F.when(known > 0, told / known)

    return (
        texts.select("copies", "__rest", F.explode(entities).alias("entity"))
        .join(_small(with_entity), "entity")
        .select("copies", "entity", "with_entity", F.explode(_terms()).alias("__word"))
        .withColumn("__term", F.xxhash64("__word"))
        .join(_small(with_term), "__term")
        # No more documents hold both than hold the entity.
        .where(disclosure("with_entity") >= max_disclosure)
        .groupBy("entity", "__term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("both"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
        .select("entity", "__term", disclosure("both").alias("disclosure"))
        .where(F.col("disclosure") >= max_disclosure)
    )


def personal_data(docs: DataFrame, max_disclosure: float = 0.8, min_contexts: int = 3) -> DataFrame:
    """``doc_id``, ``__text_hash`` and ``spans`` (kind, start, end) of every document.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and ``term``. A term that discloses any entity
    is listed at all its places in all documents. Places are in characters, the end exclusive; spans
    are ordered by start and kind. NULL and empty texts have none. Rows that repeat a ``doc_id``, or
    lack one, are all returned.
    """
    found = store_table(find_entities(docs), "entities")
    evidence = (*_texts_and_terms(found, min_contexts), found.count(), max_disclosure, min_contexts)
    of_one = disclosing_terms(*evidence).select("__term")
    telling = store_table(of_one.union(terms_beside_entities(*evidence).select("__term")).distinct(), "disclosing-terms")
    held = (
        found.select("__row", F.explode(_terms()).alias("__word"))
        .withColumn("__term", F.xxhash64("__word"))
        .join(_small(telling), "__term", "left_semi")
        .groupBy("__row")
        .agg(F.collect_list("__word").alias("__held"))
    )
    added = (
        found.select("__row", "__rest")
        .join(held, "__row")
        .select(
            "__row",
            F.transform(
                _located(F.col("__rest"), TERM, "term", lambda value: F.array_contains("__held", F.lower(value))), _place
            ).alias("__added"),
        )
    )
    names = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.concat(F.transform("entities", _place), F.coalesce("__added", F.array())))
    return found.drop("__rest").join(added, "__row", "left").select(
        "doc_id",
        "__text_hash",
        F.transform(
            spans, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        ).alias("spans"),
    )


def _place(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))


def sanitise(docs: DataFrame, max_disclosure: float = 0.8, min_contexts: int = 3) -> DataFrame:
    """``docs`` with personal data and the terms that disclose it generalised in ``text``.

    Each span becomes its kind in brackets; disclosing terms become ``[number]`` or ``[word]``.
    All rows and columns stay, and NULL texts stay NULL.
    """
    spans = personal_data(docs, max_disclosure, min_contexts).dropDuplicates(["doc_id", "__text_hash"])
    spans = spans.select(F.col("doc_id").alias("__doc"), F.col("__text_hash").alias("__hash"), F.col("spans").alias("__spans"))
    joined = docs.join(
        spans, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64(text_or_empty("text")) == F.col("__hash")), "left"
    )
    text = F.col("text")

    def cover(seen: Column, span: Column) -> Column:
        own = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        label = F.when(span["kind"] != "term", span["kind"]).when(own.rlike(r"^\p{N}+$"), "number").otherwise("word")
        between = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        # A span inside an earlier one is covered already.
        return F.when(span["start"] < seen["at"], seen).otherwise(
            F.struct(span["end"].alias("at"), F.concat(seen["text"], between, F.lit("["), label, F.lit("]")).alias("text"))
        )

    clean = F.aggregate(
        "__spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        cover,
        lambda seen: F.concat(seen["text"], F.substring(text, seen["at"] + 1, F.length(text))),
    )
    return joined.withColumn("text", F.when(F.size("__spans") > 0, clean).otherwise(text)).select(docs.columns)

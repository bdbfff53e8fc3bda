"""Named corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    decision_list,
    decontamination,
    disclosure,
    line_runs,
    packing,
    quality_model,
    secret_scan,
    simhash,
    token_counts as token_count,
)
from blotter.llm.columns import read_documents, read_labels, text_or_empty
from blotter.llm.text_statistics import with_text_statistics
from blotter.session import store_table


def shared_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many go because other documents hold them, and a digest of the rest."""
    kept = line_runs.drop_shared_lines(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty("text").cast("binary"), 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text statistics, whether fixed limits reject it, and the learned verdict."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    statistics = store_table(with_text_statistics(docs).drop("text"), "text-statistics")
    return decision_list.judge_quality(statistics, read_labels(spark, folder))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document of its near-duplicate group."""
    return simhash.near_duplicates(read_documents(spark, folder), shingle_words=3, radius=3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its calibrated quality score, and whether its label was kept from the model."""
    return quality_model.score_quality(read_documents(spark, folder), read_labels(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in documents: document, item, similarity and place in the text."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontamination.find_contamination(read_documents(spark, folder), benchmark)


def packed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard of 40 with nearly equal bytes, and its place there."""
    packed = packing.pack_documents(read_documents(spark, folder), shards=40)
    return packed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A vocabulary's rank file from ``folder``, or from the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and digests of their ids and of the decoded text."""
    ranks = rank_file(tokenizer_dir)
    encoded = byte_bpe.encode_documents(read_documents(spark, folder).select("doc_id", "text"), ranks)
    return byte_bpe.decode_documents(encoded.drop("text"), ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def verified_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``: whether the ids decode to the text."""
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "text"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id",
        "token_ids",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text").cast("binary")).alias("round_trip"),
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _span_digests(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Count each base kind and digest their spans; ``spans`` lists these and all others."""
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets in the text and inside its encodings, with their places."""
    return _span_digests(secret_scan.scan_documents(read_documents(spark, folder)), ["assign", "access", "hex"])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data by its form, and terms that disclose it, with their places."""
    found = disclosure.personal_data(read_documents(spark, folder))
    return _span_digests(found, ["email", "ip", "card", "phone"])


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON file from ``folder``, or from the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text()


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Per document: its bytes and tokens, and whether it has more than ``limit`` tokens."""
    counted = token_count.count_tokens(read_documents(spark, folder), tokenizer_definition(tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

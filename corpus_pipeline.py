"""The corpus pipeline: raw documents in, token ids of the good, distinct and clean ones out.

Each stage reads what the one before it wrote. ``run`` stores every stage's result under the
session's shared checkpoint folder, so a lost executor or a failed stage repeats that stage alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decision_list, decontamination, jobs, line_runs, simhash
from blotter.llm.columns import read_documents, read_labels
from blotter.session import store_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the fixed limits nor the learned quality rules reject."""
    return decision_list.keep_good_documents(docs, read_labels(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without lines that other documents already hold."""
    return line_runs.rewrite_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    return jobs.verified_tokens(docs, jobs.rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

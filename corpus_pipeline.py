"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before has kept, as Parquet, so an
executor lost in one stage does not bring back the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.byte_pairs import encoded
from pagegraph.llm.exact_duplicates import without_exact_duplicates
from pagegraph.llm.mixing import mixed
from pagegraph.llm.near_duplicates import without_near_duplicates
from pagegraph.llm.tables import stored
from pagegraph.llm.toxicity import toxicity_labels, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a model trained on the labels rejects as toxic."""
    return without_toxic(docs, toxicity_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return without_exact_duplicates(docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, "doc_id", "text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    return mixed(docs, "doc_id", "text", "source")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids and say whether they decode to the text again."""
    ids = encoded(docs.select("doc_id", "source", "text"), "text", check_column="round_trip")
    return ids.select(
        "doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"), "round_trip"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)

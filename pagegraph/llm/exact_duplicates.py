"""Exact duplicates found by refining groups: length, then a prefix, then the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.tables import pick_rows, row_key, stored

PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(
    docs: DataFrame, id_column: str, text_column: str, keep_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Texts of a length that no other text has are unique, and so are texts
    whose length and first characters no other text shares.  Only the rest
    are hashed in full.

    Returns one row for each input row: the id, the ``keep_columns``,
    ``row_key`` (see ``tables.row_key``), ``keep_id``, ``group_size`` and
    ``kept``.  The row with the smallest id of a group is kept; where several
    rows share that id, one of them.  Null ids come last.  Null and empty
    texts are equal.
    """
    carried = [f"k{i}" for i in range(len(keep_columns))]
    body = F.col("body")
    rows = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        F.col(id_column).alias("doc"),
        *[F.col(c).alias(k) for c, k in zip(keep_columns, carried, strict=True)],
        normalised(F.col(text_column)).alias("body"),
    ).select(
        "*",
        F.length(body).alias("length"),
        F.xxhash64(F.substring(body, 1, PREFIX_CHARS)).alias("prefix"),
    )
    sized = stored(rows.groupBy("length", "prefix").agg(F.count("*").alias("n")), "text-sizes")
    lengths = sized.groupBy("length").agg(F.sum("n").alias("m")).where("m > 1")
    shared = (
        sized.join(lengths, "length", "left_semi")
        .where("n > 1")
        .select("length", "prefix", F.lit(True).alias("shared"))
    )
    hashed = stored(
        rows.join(shared.hint("shuffle_hash"), ["length", "prefix"], "left").select(
            "row_key",
            "doc",
            *carried,
            F.when(F.col("shared"), F.sha2("body", 256)).alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-hashes",
    )
    groups = (
        hashed.where("text_hash is not null")
        .groupBy("text_hash")
        .agg(
            F.min(F.struct(F.col("doc").isNull(), "doc", "row")).alias("first"),
            F.count("*").alias("group_size"),
        )
    )
    # Texts without a hash stay out of the join, where they would share one key.
    unique = hashed.where("text_hash is null").select(
        *hashed.columns, F.lit(None).alias("first"), F.lit(None).alias("group_size")
    )
    grouped = hashed.join(groups, "text_hash").select(*unique.columns)
    alone = F.col("first").isNull()
    return grouped.union(unique).select(
        F.col("doc").alias(id_column),
        *[F.col(k).alias(c) for c, k in zip(keep_columns, carried, strict=True)],
        "row_key",
        F.when(alone, F.col("doc")).otherwise(F.col("first.doc")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
    )


def without_exact_duplicates(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept")
    return pick_rows(
        docs, kept.groupBy("row_key").agg(F.lit(1).alias("copies")), id_column, text_column
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stands for it and the digest of its text."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "text", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    )
    groups = exact_duplicates(documents, "doc_id", "text", keep_columns=("text_sha256",))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

"""Readers for the page and link snapshots and the converted graph files.

Snapshots come as headerless CSV (fields by position; a field holding a
comma, quote or line break is double-quoted with inner quotes doubled) or
as SQL dumps of ``INSERT INTO ... VALUES (...),(...);`` lines.  Converted
graph files are JSON Lines with every value a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.session import use_utc
from pagegraph.sources.tables import WIKI_LINK, WIKI_PAGE


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    use_utc(spark)
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_pages_csv(spark: SparkSession, path: str) -> DataFrame:
    """Page snapshot CSV: page_id, page_namespace, page_title (all namespaces)."""
    return _read_csv(spark, path, WIKI_PAGE).select("page_id", "page_namespace", "page_title")


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Link snapshot CSV: pl_from, pl_namespace, pl_title (duplicates kept)."""
    return _read_csv(spark, path, WIKI_LINK).select("pl_from", "pl_namespace", "pl_title")


def read_graph_json(
    spark: SparkSession, pages_path: str, links_path: str
) -> tuple[DataFrame, DataFrame]:
    """Converted page and link JSON Lines, ids cast back to integers.

    Returns (pages with page_id, page_namespace = 0, page_title) and
    (links with pl_from, pl_title), ready for ``operators.graph``.
    """
    use_utc(spark)
    pages = spark.read.schema("page_id string, page_title string").json(pages_path).select(
        F.col("page_id").try_cast("bigint").alias("page_id"),
        F.lit(0).alias("page_namespace"),
        "page_title",
    )
    links = spark.read.schema("pl_title string, pl_from string").json(links_path).select(
        F.col("pl_from").try_cast("bigint").alias("pl_from"), "pl_title"
    )
    return pages, links


# One parenthesised tuple: quoted strings (backslash escapes) or bare tokens.
# Possessive quantifiers keep matching iterative on very long titles.
_TUPLE = r"\((?:'(?:[^'\\]++|\\.)*+'|[^'()]++)*+\)"
# One field inside a tuple: a quoted string or a bare token.
_FIELD = r"'(?:[^'\\]++|\\.)*+'|[^,']++"


def _unescaped(text: Column) -> Column:
    """Text of a quoted SQL value: line breaks, tabs and other escaped signs restored."""

    def restored(part: Column) -> Column:
        for letter, sign in (("n", "\n"), ("r", "\r"), ("t", "\t"), ("0", "\0")):
            part = F.replace(part, F.lit("\\" + letter), F.lit(sign))
        return F.replace(part, F.lit("\\"), F.lit(""))

    # Escaped backslashes are taken out first, so that they escape nothing.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restored), "\\")


def _sql_value(token, spark_type: str):
    quoted = token.startswith("'")
    text = _unescaped(F.substring(token, 2, F.length(token) - 2))
    if spark_type == "string":
        return F.when(token == "NULL", F.lit(None).cast("string")).when(quoted, text).otherwise(token)
    return F.when(token == "NULL", F.lit(None)).otherwise(token.try_cast(spark_type)).cast(spark_type)


def parse_sql_dump(
    lines: DataFrame, table: str, schema: str, partitions: int | None = None
) -> DataFrame:
    """Rows of ``INSERT INTO `table` VALUES (...),...;`` lines, typed by ``schema``.

    ``lines`` has a ``value`` column of dump text.  Other SQL lines are
    ignored.  Lines are spread over tasks by their size before parsing (or
    over ``partitions`` tasks), because a compressed dump is read by one task.
    """
    prefix = f"INSERT INTO `{table}` VALUES "
    inserts = lines.where(F.col("value").startswith(prefix))
    spread = inserts.repartition(partitions) if partitions else inserts.hint("rebalance")
    tuples = spread.select(F.explode(F.regexp_extract_all("value", F.lit(f"({_TUPLE})"), 1)).alias("t"))
    fields = tuples.select(
        F.regexp_extract_all(F.substring("t", 2, F.length("t") - 2), F.lit(f"({_FIELD})"), 1).alias("f")
    )
    cols = [c.strip().split(" ") for c in schema.split(",")]
    return fields.select(*[_sql_value(F.get("f", i), t).alias(name) for i, (name, t) in enumerate(cols)])


def read_page_sql_dump(spark: SparkSession, path: str) -> DataFrame:
    """Page table rows from a SQL dump file (plain or compressed text)."""
    use_utc(spark)
    return parse_sql_dump(spark.read.text(path), "page", WIKI_PAGE)


def read_link_sql_dump(spark: SparkSession, path: str) -> DataFrame:
    """Link table rows (pl_from, pl_namespace, pl_title, pl_from_namespace) from a SQL dump."""
    use_utc(spark)
    return parse_sql_dump(spark.read.text(path), "pagelinks", WIKI_LINK)

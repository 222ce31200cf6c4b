"""Block and allow lists for web pages, carried over to aliases of blocked pages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.components import components
from pagegraph.llm.tables import stored

# Host, path and what to do with pages below them.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

CANONICAL = r"""(?is)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = (
    r"""(?is)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
)

# How HTML writes an ampersand inside an attribute.
AMPERSAND = r"(?i)&(?:amp|#38|#x26);"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased, else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to the query, the fragment or the end, else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_node(url: Column) -> Column:
    """A number for a page's address: host, path and query, without the fragment.

    Addresses that differ in their scheme or in a slash at the end of the path
    are the same page.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.xxhash64(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), query)


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` parts followed."""
    parts = F.split(path, "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == ".", done)
        .when(part == "..", F.slice(done, 1, F.greatest(F.lit(1), F.size(done) - 1)))
        .otherwise(F.array_append(done, part)),
    )
    # A dot part at the end names a folder.
    folder = F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.array_join(kept, "/"), folder)).otherwise(path)


def absolute_url(target: Column, host: Column, path: Column) -> Column:
    """The address that a link on the page at ``host`` and ``path`` leads to.

    Null for targets that are no web addresses, such as ``mailto:``.
    """
    own = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    rest = F.substring(target, F.length(own) + 1, F.length(target))
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)?", 1))
    full = F.when(own == "", path).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .otherwise(F.concat(F.lit("http://"), host, _without_dots(full), rest))
    )


def with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with host, path) and the longest rule that fits each.

    Adds ``rule`` (host and path together) and ``action``, both null where no
    rule fits.  A rule fits its host and all subdomains, for paths that start
    with its own; of rules of the same length, allow wins.  Rules are looked
    up once for each host, so a host with many pages costs no more.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    rule = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        (F.col("action") == "allow").alias("allow"),
        F.col("rule_path").alias("path"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("action").alias("action"),
    )
    by_host = (
        pages.select("host")
        .distinct()
        .select("host", F.explode(parents).alias("rule_host"))
        .join(rules, "rule_host")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(rule), asc=False).alias("rules"))
    )
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
    return (
        pages.join(by_host, "host", "left")
        .withColumn("fit", F.get(fitting, F.lit(0)))
        .withColumn("rule", F.col("fit.rule"))
        .withColumn("action", F.col("fit.action"))
        .drop("rules", "fit")
    )


def judge_pages(
    pages: DataFrame, rules: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    """Decide for every page whether to block it.

    ``rules`` has rule_host, rule_path and action (allow or block).  A page
    with a rule follows it.  Any other page takes the decision of its aliases,
    which are all addresses connected by canonical links and redirects of
    pages, with or without a row of their own: it is blocked if a rule blocks
    one of them and none allows one.

    Returns one row for each input row: the id, ``host``, ``path``, ``rule``
    and ``verdict``.  A url that is null or has no ``://`` has an empty host
    and path and no aliases, and is allowed.
    """
    url, html = F.col("url"), F.col("html")
    targets = F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))
    absolute = F.transform(
        F.filter(F.coalesce(targets, F.array().cast("array<string>")), lambda t: t != ""),
        lambda t: absolute_url(
            F.regexp_replace(t, AMPERSAND, "&"), F.col("host"), F.col("path")
        ),
    )
    addresses = F.transform(
        absolute,
        lambda t: F.struct(
            url_host(t).alias("host"), url_path(t).alias("path"), url_node(t).alias("node")
        ),
    )
    parsed = stored(
        pages.select(
            F.col(id_column).alias("page"), F.col(url_column).alias("url"),
            F.col(html_column).alias("html"),
        )
        .withColumn("host", url_host(url))
        .withColumn("path", url_path(url))
        .select(
            "page", "host", "path",
            F.when(F.col("host") != "", url_node(url)).alias("node"),
            F.filter(addresses, lambda t: t["host"] != "").alias("targets"),
        ),
        "pages",
    )
    linked = parsed.where("node is not null").select(
        F.col("node").alias("a"), F.explode("targets").alias("target")
    )
    groups = components(linked.select("a", F.col("target.node").alias("b"))).withColumnRenamed(
        "component", "aliases"
    )

    def with_aliases(addresses: DataFrame) -> DataFrame:
        return addresses.join(groups, "node", "left").withColumn(
            "aliases", F.coalesce("aliases", "node")
        )

    grouped = stored(with_aliases(with_rules(parsed.drop("targets"), rules)), "judged-pages")
    # Targets count whether or not they are pages of the table.
    judged_targets = with_aliases(with_rules(linked.select("target.*").distinct(), rules))
    decided = (
        grouped.select("aliases", "action")
        .union(judged_targets.select("aliases", "action"))
        .where("action is not null and aliases is not null")
        .groupBy("aliases")
        .agg((~F.bool_or(F.col("action") == "allow")).alias("blocked"))
    )
    verdict = F.coalesce(
        "action", F.when(F.col("blocked"), F.lit("block")).otherwise(F.lit("allow"))
    )
    return grouped.join(decided, "aliases", "left").select(
        F.col("page").alias(id_column), "host", "path", "rule", verdict.alias("verdict")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the rule that fits it and whether it is blocked."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    names = ("rule_host", "rule_path", "action")
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, r, strict=True)]) for r in RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return judge_pages(pages, rules, "page_id", "url", "html")

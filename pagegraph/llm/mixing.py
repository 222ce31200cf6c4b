"""Mix sources to target weights by pivotal rounding of copy counts.

A document is taken ``target / size`` times its source's share.  The whole
part of that number is certain; the fraction is settled by passing words on:
the largest open document is paired with the smaller ones of its block, and
takes from them the words that it lacks for one more copy, or leaves them its
own.  The words expected from a block stay the same at every step.  The
direction is random in such a way that no document's expectation changes, as
long as the smaller ones can make up for either.  Where they can make up for
one only, that one is taken: the target of the source comes first.  What is
open at the end is a small document, so each source ends close to its target,
also when a few long texts hold most of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagegraph.llm.tables import pick_rows, row_key, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the words of all sources by weight, none above three times its size.

    ``sizes`` has one row per source: source, source_size.  In the order of
    their code points, null last, sources weigh 5, 2, 1 and again.  Sources
    are filled in the order in which they reach their limit; from the first
    one that stays below it on, all get the same number of words per weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn + 1).cast("int"))
    limit = F.col("source_size") * MOST_COPIES
    fill = Window.orderBy("level", F.col("source").isNull(), "source")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    planned = (
        sizes.withColumn("weight", weight)
        .withColumn("level", limit / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything))
        .withColumn("weights", F.sum("weight").over(everything))
        .withColumn(
            "even",
            (F.col("words") - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))),
        )
        .withColumn("place", F.row_number().over(fill))
        .withColumn(
            "first",
            F.min(
                F.when(F.col("even") <= F.col("level"), F.struct("place", "even"))
            ).over(everything),
        )
    )
    target = F.least(limit.cast("double"), F.col("weight") * F.coalesce("first.even", "level"))
    return planned.select("source", "source_size", target.alias("target"))


def _uniform(*columns: Column) -> Column:
    """A number in (0, 1) that the columns' values fix."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _settle(units: Column) -> Column:
    """Fold an array of units (size, row, words), largest first, until one is open.

    ``words`` is what a unit is expected to add to the mix, between 0 and its
    size.  Returns ``open``, an array with the last unit, and ``settled``: the
    rows before it with ``up``, whether they get one more copy.  If the smaller
    units cannot make up for a large one, it is rounded to the side that they
    can come closer to, and the last unit carries the difference on.
    """
    start = F.struct(
        units.alias("open"), F.array().cast("array<struct<row:bigint,up:boolean>>").alias("settled")
    )

    def step(state: Column, _: Column) -> Column:
        first = F.get(state["open"], F.lit(0))
        rest = F.slice(state["open"], F.lit(2), F.size(state["open"]))
        # Words that the rest can give away, and words that it has room for.
        spare = F.aggregate(
            rest,
            F.struct(F.lit(0.0).alias("has"), F.lit(0.0).alias("room")),
            lambda sums, u: F.struct(
                (sums["has"] + F.greatest(u["words"], F.lit(0.0))).alias("has"),
                (sums["room"] + F.greatest(u["size"] - u["words"], F.lit(0.0))).alias("room"),
            ),
        )

        def missed(need: Column, by: Column) -> Column:
            return F.greatest(need - by["has"], -need - by["room"], F.lit(0.0))

        def direction(by: Column) -> Column:
            over, under = missed(first["size"] - first["words"], by), missed(-first["words"], by)
            drawn = _uniform(first["row"]) * first["size"] < first["words"]
            up = F.when(over == under, drawn).otherwise(over < under)
            return F.struct(up.alias("up"), by["has"].alias("has"), by["room"].alias("room"))

        def amounts(way: Column) -> Column:
            need = F.when(way["up"], first["size"] - first["words"]).otherwise(-first["words"])
            given = F.least(need, way["has"])
            taken = F.least(-need, way["room"])
            return F.struct(
                way["up"].alias("up"),
                F.when(given > 0, given / way["has"]).otherwise(0.0).alias("give"),
                F.when(taken > 0, taken / way["room"]).otherwise(0.0).alias("take"),
                (F.greatest(need - way["has"], F.lit(0.0))
                 - F.greatest(-need - way["room"], F.lit(0.0))).alias("left"),
            )

        def passed(move: Column) -> Column:
            def changed(u: Column, place: Column) -> Column:
                words = (
                    u["words"]
                    - move["give"] * F.greatest(u["words"], F.lit(0.0))
                    + move["take"] * F.greatest(u["size"] - u["words"], F.lit(0.0))
                    - F.when(place == F.size(rest) - 1, move["left"]).otherwise(0.0)
                )
                return F.struct(u["size"].alias("size"), u["row"].alias("row"), words.alias("words"))

            done = F.struct(first["row"].alias("row"), move["up"].alias("up"))
            return F.struct(
                F.transform(rest, changed).alias("open"),
                F.array_append(state["settled"], done).alias("settled"),
            )

        # One-element arrays name a value, so that it is computed once.
        named = F.array(spare)
        for follow in (direction, amounts, passed):
            named = F.transform(named, follow)
        return F.when(F.size(state["open"]) <= 1, state).otherwise(F.get(named, F.lit(0)))

    return F.aggregate(units, start, step)


def _rounded(units: DataFrame) -> DataFrame:
    """Settle the open fractions of all sources (columns source, size, row, words).

    Blocks of about ``BLOCK`` units are settled side by side, each leaving one
    small unit; these form the blocks of the next level, up to a single unit
    for each source, which is rounded to the nearer side.
    """
    settled = []
    while True:
        counts = units.groupBy(F.col("source").alias("s")).agg(
            F.ceil(F.count("*") / BLOCK).cast("bigint").alias("blocks")
        )
        most = counts.agg(F.max("blocks")).first()[0]
        if most is None:
            break
        # Units that carry more words than they can settle pass them on first.
        excess = F.greatest(-F.col("words"), F.col("words") - F.col("size"), F.lit(0.0))
        blocks = (
            units.join(counts, F.col("source").eqNullSafe(F.col("s")))
            .select(
                "source",
                F.pmod(F.xxhash64("row", F.lit(len(settled))), "blocks").alias("block"),
                F.struct(excess.alias("excess"), "size", "row", "words").alias("unit"),
            )
            .groupBy("source", "block")
            .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        )
        ordered = F.transform(
            "units",
            lambda u: F.struct(
                u["size"].alias("size"), u["row"].alias("row"), u["words"].alias("words")
            ),
        )
        folded = stored(blocks.select("source", _settle(ordered).alias("s")), "mix-level")
        settled.append(folded.select(F.explode("s.settled").alias("u")).select("u.row", "u.up"))
        units = folded.select("source", F.explode("s.open").alias("u")).select("source", "u.*")
        if most <= 1:
            settled.append(units.select("row", (F.col("words") * 2 >= F.col("size")).alias("up")))
            break
    if not settled:
        return units.select("row", F.lit(True).alias("up"))
    out = settled[0]
    for more in settled[1:]:
        out = out.union(more)
    return out


def mix_sources(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Say how often each document is taken so that sources reach their targets.

    Returns one row for each input row: the id, ``source``, ``row_key`` (see
    ``tables.row_key``), ``size`` (its words), ``source_size``, ``target``
    (words wanted from its source), ``copies`` and ``taken`` (copies times
    size).  Documents without words are never taken.  The choice depends on
    the rows alone, so it is the same in every run.
    """
    facts = docs.select(
        row_key(id_column, text_column).alias("row_key"),
        F.col(id_column).alias("doc"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
    )
    facts = stored(facts, "mix-sizes")
    sizes = facts.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes), "mix-targets").withColumnRenamed("source", "s")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Rows that agree in every column are told apart by a number among themselves.
    planned = stored(
        facts.groupBy("row_key", "doc", "source", "size")
        .agg(F.count("*").alias("repeats"))
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
        .join(targets, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("whole", F.floor(wanted))
        .select(
            "row_key", "doc", "source", "size", "source_size", "target", "whole",
            F.xxhash64("row_key", "source", "repeat").alias("row"),
            (wanted - F.col("whole")).alias("part"),
        ),
        "mix-plan",
    )
    open_units = planned.where("size > 0 and part > 0").select(
        "source", "size", "row", (F.col("part") * F.col("size")).alias("words")
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole") + F.coalesce("up", F.lit(False)).cast("bigint")
    ).otherwise(F.lit(0).cast("bigint"))
    return (
        planned.join(_rounded(open_units), "row", "left")
        .withColumn("copies", copies)
        .select(
            F.col("doc").alias(id_column),
            "source", "row_key", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mixed(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``docs`` with each row as often as the mix of its sources takes it."""
    taken = mix_sources(docs, id_column, text_column, source_column)
    copies = taken.groupBy("row_key").agg(F.sum("copies").alias("copies"))
    return pick_rows(docs, copies, id_column, text_column)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    taken = mix_sources(documents, "doc_id", "text", "source")
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")

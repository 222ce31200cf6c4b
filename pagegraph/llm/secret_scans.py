"""Secrets in texts: candidates by pattern, false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.llm.tables import stored

CONTEXT_CHARS = 40

# Names that credentials are given in code and settings.
CREDENTIAL_NAMES = "token|secret|passw|pwd|key|auth|credential|bearer"

# Runs of at least 16 signs that keys are made of, with a digit or a capital
# after a small letter in them, or an assignment or a credential's name before.
SIGN = "[A-Za-z0-9+/_-]"
CANDIDATE = (
    rf"(?<!{SIGN})(?={SIGN}{{16}})"
    r"(?:(?=[A-Za-z+/_-]*+[0-9])|(?=[A-Z+/_-]*+[a-z][a-z+/_-]*+[A-Z])"
    r"""|(?<=[=:]\s{0,4}["']?)"""
    rf"|(?<=(?i:{CREDENTIAL_NAMES})(?s:.{{0,{CONTEXT_CHARS}}})))"
    rf"{SIGN}{{16,}}+={{0,2}}"
)

FEATURES = [
    "length",
    "digits",
    "letter_digit_changes",
    "case_changes",
    "distinct_signs",
    "dictionary_share",
    "in_path",
    "assigned",
    "quoted",
    "credential_name",
    "words_around",
]
TREES, DEPTH, SEED = 30, 6, 11


def findings(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every place of every candidate in each text with the signs around it.

    Columns: doc, candidate, place (characters from 0), before, after.
    """
    # The text is gaps[0], found[0], gaps[1], found[1] and so on.
    texts = (
        docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
        .where(F.col("text").rlike(CANDIDATE))
        .select(
            "doc",
            F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
            F.split("text", CANDIDATE).alias("gaps"),
        )
    )
    found, gaps = F.col("found"), F.col("gaps")
    places = F.aggregate(
        F.transform(
            found,
            lambda c, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(c).alias("own")),
        ),
        F.struct(F.array().cast("array<int>").alias("places"), F.lit(0).alias("end")),
        lambda done, c: F.struct(
            F.array_append(done["places"], done["end"] + c["gap"]).alias("places"),
            (done["end"] + c["gap"] + c["own"]).alias("end"),
        ),
        lambda done: done["places"],
    )

    def around(candidate: Column, i: Column) -> Column:
        # Three candidates are longer than the context.
        before = [part for k in (3, 2, 1) for part in (F.get(found, i - k), F.get(gaps, i - k + 1))]
        after = [part for k in (1, 2, 3) for part in (F.get(gaps, i + k), F.get(found, i + k))]
        return F.struct(
            candidate.alias("candidate"),
            F.right(F.concat_ws("", *before), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.concat_ws("", *after), F.lit(CONTEXT_CHARS)).alias("after"),
        )

    return (
        texts.select("doc", F.transform(found, around).alias("c"), places.alias("place"))
        .select("doc", F.explode(F.arrays_zip("c", "place")).alias("f"))
        .select("doc", "f.c.candidate", "f.place", "f.c.before", "f.c.after")
    )


def _share(pattern: str) -> Column:
    """Places of a pattern in the candidate for each of its signs."""
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def _words(text: Column) -> Column:
    """The runs of three or more ASCII letters, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z]{3,}"), F.lit(0)), F.lower)


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers in ``FEATURES`` to stored findings.

    ``dictionary_share`` is the part of a candidate that is made of words.
    The dictionary consists of the words that stand next to at least two
    different findings, so it follows the languages of the corpus.
    """
    numbered = stored(found.withColumn("row", F.monotonically_increasing_id()), "findings")
    words = (
        numbered.select("candidate", F.explode(_words(F.concat_ws(" ", "before", "after"))).alias("word"))
        .groupBy("word")
        .agg(F.min("candidate").alias("low"), F.max("candidate").alias("high"))
        .where("low <> high")
        .select("word")
    )
    covered = (
        numbered.select("row", F.explode(_words(F.col("candidate"))).alias("word"))
        .join(words, "word", "left_semi")
        .groupBy("row")
        .agg(F.sum(F.length("word")).alias("in_words"))
    )
    before, after = F.col("before"), F.col("after")
    return numbered.join(covered, "row", "left").select(
        "doc",
        "candidate",
        "place",
        F.length("candidate").cast("double").alias("length"),
        _share("[0-9]").alias("digits"),
        _share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])").alias("letter_digit_changes"),
        _share("[a-z](?=[A-Z])|[A-Z](?=[a-z])").alias("case_changes"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate")).alias(
            "distinct_signs"
        ),
        (F.coalesce("in_words", F.lit(0)) / F.length("candidate")).alias("dictionary_share"),
        (before.rlike(r"[/\\.]$") | F.col("candidate").rlike("/.*/")).cast("double").alias("in_path"),
        before.rlike(r"""[=:]\s*["']?$""").cast("double").alias("assigned"),
        (before.rlike("""["']$""") & after.rlike("""^["']""")).cast("double").alias("quoted"),
        before.rlike(f"(?i)({CREDENTIAL_NAMES})").cast("double").alias("credential_name"),
        F.size(_words(F.concat_ws(" ", before, after))).cast("double").alias("words_around"),
    )


def secrets(docs: DataFrame, labelled: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Candidates of all texts with their chance to be real secrets.

    ``labelled`` has earlier findings: doc (the id), candidate and label (1 for
    a secret, 0 for a false positive).  A random forest learns from those that
    are found again; without examples of both kinds, every score is the share
    of secrets among the labels, or 0.5 without any.

    Returns one row for each place of a candidate: the id, ``place``
    (characters before it), ``length``, ``secret_sha256``, ``score`` and
    ``is_secret`` (a score of at least one half at any place of the candidate
    in its text).  The secrets themselves are not returned.  Null and empty texts have none.
    """
    featured = stored(with_features(findings(docs, id_column, text_column)), "secret-features")
    known = (
        labelled.where("label in (0, 1)")
        .groupBy(F.col("doc").alias("of"), F.col("candidate").alias("text"))
        .agg(F.max("label").cast("double").alias("label"))
    )
    same = F.col("doc").eqNullSafe(F.col("of")) & (F.col("candidate") == F.col("text"))
    examples = featured.join(known, same).select(*FEATURES, "label")
    counts = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(counts) == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(
            labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED
        ).fit(vectors.transform(examples))
        scored = forest.transform(vectors.transform(featured)).withColumn(
            "score", F.get(vector_to_array("probability"), F.lit(1))
        )
    else:
        scored = featured.withColumn("score", F.lit(0.5 if not counts else float(max(counts))))
    everywhere = Window.partitionBy("doc", "candidate")
    return scored.withColumn("highest", F.max("score").over(everywhere)).select(
        F.col("doc").alias(id_column),
        "place",
        F.col("length").cast("int").alias("length"),
        F.sha2("candidate", 256).alias("secret_sha256"),
        "score",
        (F.col("highest") >= 0.5).alias("is_secret"),
    )

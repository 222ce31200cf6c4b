"""Keyed result tables: layouts, partition replacement and upserts.

Each table is laid out for its lookup key:

* hourly -- key (title, ts); partitioned by ``day``; every file sorted by
  title, so Parquet row-group statistics let a lookup by title skip all but
  one row group per file.
* daily -- key (day, title); partitioned by ``day``, sorted by title.
* graph -- key (pgfrom, pgto); partitioned into buckets by a hash of pgfrom and
  sorted by pgfrom, so that a lookup reads only the buckets of its titles and
  an update rewrites only the buckets it touches.  All rows with one pgto have
  the same list, so ``write_shared`` keeps each list once, beside the keys; a
  hub's list would otherwise stand in every row of its many links.

Rows are placed with a ``rebalance`` on the partition (or first key)
column: adaptive execution splits a day or key holding a large share of the
rows over several tasks and merges small ones, and unlike range
partitioning it needs no sampling pass that would compute the input twice.

Writes go through Spark's file commit protocol, so a failed task is retried
without leaving partial files behind.  Replacing partitions uses dynamic
partition overwrite: only the partitions present in the new rows change.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.operators.joins import broadcast_if_small
from pagegraph.session import cut_lineage, scratch_path


@dataclass(frozen=True)
class TableSpec:
    """A stored table: key columns, partition column, sort order and typed columns.

    With ``buckets``, the partition column is no column of the rows but a hash of
    their first key column.  A large table takes more buckets
    (``dataclasses.replace(GRAPH, buckets=4096)``), the same ones each time.
    ``decided_by`` names the key column that decides a row's values, if one does.
    """

    key: tuple[str, ...]
    partition_by: str
    sort_by: tuple[str, ...]
    schema: str
    buckets: int | None = None
    decided_by: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(column.split()[0] for column in self.schema.split(", "))

    def only(self, *columns: str, key: tuple[str, ...]) -> TableSpec:
        """A table of some of the columns with its own key."""
        schema = ", ".join(c for c in self.schema.split(", ") if c.split()[0] in columns)
        return replace(self, key=key, sort_by=key, schema=schema, decided_by=None)

    @property
    def keys(self) -> TableSpec:
        """The table of keys that ``write_shared`` stores."""
        return self.only(*self.key, key=self.key)

    @property
    def values(self) -> TableSpec:
        """The table of values that ``write_shared`` stores, one row for each ``decided_by``."""
        others = [c for c in self.columns if c not in self.key]
        return self.only(self.decided_by, *others, key=(self.decided_by,))


HOURLY = TableSpec(
    ("title", "ts"), "day", ("title", "ts"), "title string, ts timestamp, day date, vcount bigint"
)
DAILY = TableSpec(("day", "title"), "day", ("title",), "day date, title string, vcount bigint")
TRENDING = TableSpec(
    ("day", "title"),
    "day",
    ("rank",),
    "day date, rank int, title string, vcount bigint, prev_vcount bigint, gain bigint",
)
GRAPH = TableSpec(
    ("pgfrom", "pgto"),
    "bucket",
    ("pgfrom", "pgto"),
    "pgfrom string, pgto string, pgtoto array<string>",
    buckets=64,
    decided_by="pgto",
)

# Rows with the same values get them in one task up to this many rows; more rows are
# dealt over several tasks, but no more than SHARED_PARTS.
ROWS_PER_COPY = 50_000
SHARED_PARTS = 16


def _partitioned(df: DataFrame, spec: TableSpec, key: str | None = None) -> DataFrame:
    """``df`` with the partition column, which buckets derive from the key."""
    if not spec.buckets:
        return df
    return df.withColumn(
        spec.partition_by, F.pmod(F.xxhash64(key or spec.key[0]), F.lit(spec.buckets)).cast("int")
    )


def _laid_out(df: DataFrame, spec: TableSpec) -> DataFrame:
    rows = _partitioned(df.select(*spec.columns), spec).hint("rebalance", spec.partition_by)
    return rows.sortWithinPartitions(spec.partition_by, *spec.sort_by)


def write_table(df: DataFrame, path: str, spec: TableSpec, fmt: str = "parquet") -> None:
    """Write ``df`` as a new table at ``path`` in the layout of ``spec``."""
    writer = _laid_out(df, spec).write.mode("errorifexists").format(fmt)
    writer.partitionBy(spec.partition_by).save(path)


def write_shared(keys: DataFrame, values: DataFrame, path: str, spec: TableSpec) -> None:
    """Write a new table at ``path`` whose values are stored once for each ``decided_by``.

    Keys without values are no rows of the table until they get some.
    """
    write_table(keys, f"{path}/keys", spec.keys)
    write_table(values, f"{path}/values", spec.values)


def _is_shared(spark: SparkSession, path: str, spec: TableSpec) -> bool:
    return spec.decided_by is not None and _exists(spark, f"{path}/values")


def copied_values(keys: DataFrame, spec: TableSpec, rows_per_copy: int = ROWS_PER_COPY) -> DataFrame:
    """How many copies the values of very many keys need (_hash, _copies); others need one.

    There is one row for each ``rows_per_copy`` keys at most.  Values whose hashes
    agree get the same number of copies, which does no harm.
    """
    wanted = F.ceil(F.count(F.lit(1)) / rows_per_copy)
    return (
        keys.groupBy(F.xxhash64(spec.decided_by).alias("_hash"))
        .agg(F.least(wanted, F.lit(SHARED_PARTS)).cast("int").alias("_copies"))
        .where("_copies > 1")
    )


def with_values(
    keys: DataFrame,
    values: DataFrame,
    spec: TableSpec,
    marks: DataFrame | None = None,
    rows_per_copy: int = ROWS_PER_COPY,
) -> DataFrame:
    """``keys`` with their values and the further columns that ``marks`` has for some keys.

    Only values of very many rows are copied, so that the rows of a hub are not
    all put together by one task and other values move once.
    """
    busy = F.broadcast(copied_values(keys, spec, rows_per_copy))

    def counted(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(spec.decided_by)).join(busy, "_hash", "left")
        return hashed.withColumn("_copies", F.coalesce("_copies", F.lit(1))).drop("_hash")

    marked = keys if marks is None else keys.join(marks, list(spec.key), "left")
    part = F.pmod(F.xxhash64(*spec.key), F.col("_copies")).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.col("_copies") - 1))
    dealt = counted(marked).withColumn("_part", part).drop("_copies")
    copies = counted(values).withColumn("_part", parts).drop("_copies")
    return dealt.join(copies, [spec.decided_by, "_part"]).drop("_part")


def _stored_rows(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    schema = f"{spec.schema}, {spec.partition_by} int" if spec.buckets else spec.schema
    return spark.read.format(fmt).schema(schema).load(path)


def read_table(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Read a stored table, which may have no rows yet, with its columns in spec order."""
    if _is_shared(spark, path, spec):
        return read_marked(spark, path, spec).select(*spec.columns)
    return _stored_rows(spark, path, spec, fmt).select(*spec.columns)


def read_marked(spark: SparkSession, path: str, spec: TableSpec, marks: DataFrame | None = None) -> DataFrame:
    """The rows of a table of ``write_shared`` with the further columns that ``marks``
    has for some keys; these are joined before the rows get their values."""
    keys = read_table(spark, f"{path}/keys", spec.keys)
    return with_values(keys, read_table(spark, f"{path}/values", spec.values), spec, marks)


def read_keys(spark: SparkSession, path: str, spec: TableSpec, keys: DataFrame, key: str) -> DataFrame:
    """The rows of a bucketed table whose first key column is among ``keys[key]``.

    The keys are joined by bucket too, and Spark reads only the buckets that
    the keys turn out to need.
    """
    if _is_shared(spark, path, spec):
        found = cut_lineage(read_keys(spark, f"{path}/keys", spec.keys, keys, key))
        values = read_keys(spark, f"{path}/values", spec.values, found, spec.decided_by)
        return with_values(found, values, spec).select(*spec.columns)
    wanted = _partitioned(keys.select(F.col(key).alias(spec.key[0])).distinct(), spec)
    rows = _stored_rows(spark, path, spec)
    found = rows.join(broadcast_if_small(wanted), [spec.partition_by, spec.key[0]], "left_semi")
    return found.select(*spec.columns)


def replace_partitions(
    df: DataFrame, path: str, spec: TableSpec, fmt: str = "parquet", values: list | None = None
) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay.

    ``values`` lists every partition value being replaced (for example the
    days of a backfill range).  A listed partition for which ``df`` has no
    row is emptied: an empty frame is written over its folder, since dynamic
    overwrite only replaces partitions that receive rows.  Rerunning with
    the same rows gives the same table, so a job that stops part way can
    simply run again.
    """
    (
        _laid_out(df, spec)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(spec.partition_by)
        .save(path)
    )
    if values:
        spark = df.sparkSession
        wanted = spark.createDataFrame([(v,) for v in values], [spec.partition_by])
        present = _partitioned(df, spec).select(spec.partition_by).distinct()
        missing = [r[0] for r in wanted.join(present, spec.partition_by, "left_anti").collect()]
        data_cols = [c for c in spec.columns if c != spec.partition_by]
        empty = spark.createDataFrame([], df.select(*data_cols).schema)
        for value in missing:
            folder = f"{path.rstrip('/')}/{spec.partition_by}={value}"
            if _exists(spark, folder):
                empty.write.mode("overwrite").format(fmt).save(folder)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table (or any file) is stored at ``path``."""
    return _exists(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def merged_rows(old: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose key is not in ``batch``, plus all ``batch`` rows.

    Counts are replaced, never added.  Only partitions touched by the batch
    are read from ``old``: the touched partition values come from the batch
    and are applied as a semi-join, which Spark turns into dynamic partition
    pruning of the stored table's scan.
    """
    key = list(spec.key)
    part = spec.partition_by
    touched = batch.select(part).distinct()
    old_touched = old.join(touched, part, "left_semi")
    kept = old_touched.join(batch.select(*key), key, "left_anti")
    return kept.select(*spec.columns).unionByName(batch.select(*spec.columns))


def upsert_table(
    spark: SparkSession, path: str, batch: DataFrame, spec: TableSpec, fmt: str = "parquet"
) -> None:
    """Merge ``batch`` into the table at ``path``: a batch key replaces its row.

    The merged content of the touched partitions is first written to a
    staging folder under the shared checkpoint folder, because a job may not
    overwrite the files it reads.  The staged rows then replace exactly those
    partitions.  Merging the same batch again gives the same table.
    """
    if spec.buckets:
        change_rows(spark, path, batch.withColumn("removed", F.lit(False)), spec)
        return
    old = read_table(spark, path, spec, fmt)
    stage = scratch_path(spark, "upsert-stage")
    merged_rows(old, batch, spec).write.format(fmt).partitionBy(spec.partition_by).save(stage)
    replace_partitions(read_table(spark, stage, spec, fmt), path, spec, fmt)


def change_rows(spark: SparkSession, path: str, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace, add and remove single rows of the table at ``path``.

    ``changes`` has the table's columns and ``removed``; each key stands there
    once, without nulls.  Only partitions that hold one of these keys are read, and only those
    where a row really differs are written again, so a second run with the same
    changes writes nothing.  Returns the keys of the rows that are new or differ.
    """
    if _is_shared(spark, path, spec):
        raise ValueError(f"{path} keeps shared values, which change_shared changes")
    part = spec.partition_by
    key = list(dict.fromkeys([part, *spec.key]))
    values = [c for c in spec.columns if c not in key]
    # A table of keys alone has no values, so a sign stands with them.
    row = F.struct(F.lit(True).alias("_held"), *values)
    # Stored, as the partitions are looked up before the rows are merged.
    new = cut_lineage(_partitioned(changes, spec).select(*key, "removed", row.alias("new")))
    touched = broadcast_if_small(new.select(part).distinct())
    old = _stored_rows(spark, path, spec).join(touched, part, "left_semi")
    old = old.select(*key, row.alias("old"))
    merged = old.join(new, key, "full")
    removed = F.coalesce("removed", F.lit(False))
    differs = F.when(removed, F.col("old").isNotNull()).otherwise(
        F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    )
    staged = cut_lineage(
        merged.select(
            *key, F.coalesce("new", "old").alias("values"), removed.alias("removed"), differs.alias("differs")
        )
    )
    parts = sorted(row[0] for row in staged.where("differs").select(part).distinct().collect())
    if parts:
        kept = staged.where(F.col(part).isin(parts) & ~F.col("removed"))
        replace_partitions(kept.select(*key, "values.*"), path, spec, values=parts)
    return staged.where("differs and not removed").select(*spec.key)


def change_shared(
    spark: SparkSession, path: str, keys: DataFrame, values: DataFrame, spec: TableSpec
) -> DataFrame:
    """``change_rows`` for a table of ``write_shared``: changed keys and changed values.

    Returns the keys of all rows that are new or have other values than before.
    """
    new = change_rows(spark, f"{path}/keys", keys, spec.keys)
    other = change_rows(spark, f"{path}/values", values, spec.values)
    held = read_table(spark, f"{path}/values", spec.values).select(spec.decided_by)
    return cut_lineage(
        read_table(spark, f"{path}/keys", spec.keys)
        .join(other, spec.decided_by, "left_semi")
        .unionByName(new.join(held, spec.decided_by, "left_semi"))
        .select(*spec.key)
        .distinct()
    )


def write_json_lines(
    df: DataFrame, path: str, partition_by: str | None = None, shuffle: bool = True
) -> None:
    """Write ``df`` as JSON Lines with every value a string.

    With ``partition_by``, rows are first rebalanced on that column: each
    folder (for example one per hour) is written by few tasks, and adaptive
    execution splits a folder that holds a large share of the rows over
    several tasks instead of one.  ``shuffle=False`` skips that step.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    if partition_by and shuffle:
        as_text = as_text.hint("rebalance", partition_by)
    writer = as_text.write.mode("errorifexists").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected dump lines (file_name, line_no, value, reason) to a folder."""
    rejected.write.mode("append").parquet(path)

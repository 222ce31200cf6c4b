"""Column expressions that parse dump lines, counts and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A view count is a base-10 integer: ASCII digits with an optional sign.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"

# Hour stamp inside a dump file's base name: pageviews-YYYYMMDD-HHmmss.
DUMP_HOUR_PATTERN = r"(?:pageviews|projectviews)-([0-9]{8})-([0-9]{2})[0-9]{4}"

# Reasons a dump line cannot become a view record.
TOO_FEW_FIELDS = "too_few_fields"
BAD_COUNT = "bad_count"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_count(c: Column | str) -> Column:
    """The count as a bigint when the text is a 64-bit base-10 integer, else null."""
    c = _col(c)
    return F.when(c.rlike(COUNT_PATTERN), c.try_cast("bigint"))


def trimmed_count(c: Column | str) -> Column:
    """As ``strict_count`` after removing leading and trailing white space."""
    return strict_count(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def dump_fields(value: Column | str) -> Column:
    """A dump line split on single spaces; empty fields are kept."""
    return F.split(_col(value), " ", -1)


def line_reason(value: Column | str) -> Column:
    """Why a dump line is rejected, or null when it is accepted."""
    fields = dump_fields(value)
    return (
        F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(strict_count(F.get(fields, 2)).isNull(), F.lit(BAD_COUNT))
    )


def file_hour(file_name: Column | str) -> Column:
    """The UTC hour named by a ``pageviews-YYYYMMDD-HHmmss`` part of a key.

    Minutes and seconds are dropped, so a file named ``HH0001`` belongs to
    hour ``HH``.  Keys without such a part give null.
    """
    name = F.regexp_extract(_col(file_name), r"[^/]*$", 0)
    day = F.regexp_extract(name, DUMP_HOUR_PATTERN, 1)
    hour = F.regexp_extract(name, DUMP_HOUR_PATTERN, 2)
    return F.try_to_timestamp(F.concat(day, hour), F.lit("yyyyMMddHH"))


def file_stamp(file_name: Column | str) -> Column:
    """The full time in a ``pageviews-YYYYMMDD-HHmmss`` part of a key, as
    ``yyyy-MM-dd-HHmmss``; null for keys without a valid one."""
    name = F.regexp_extract(_col(file_name), r"[^/]*$", 0)
    stamp = F.regexp_extract(name, r"(?:pageviews|projectviews)-([0-9]{8}-[0-9]{6})", 1)
    return F.date_format(F.try_to_timestamp(stamp, F.lit("yyyyMMdd-HHmmss")), "yyyy-MM-dd-HHmmss")


def taken_dump_file(file_name: Column | str, root: str = "pageviews/") -> Column:
    """True for keys of hourly dump files under ``root``.

    A key is taken when it starts with ``root`` and the part below the root
    contains ``.gz`` and neither ``projectviews`` nor ``sql``; this leaves out
    project totals, checksums and SQL dumps by name.
    """
    c = _col(file_name)
    rest = F.substring(c, len(root) + 1, 1 << 30)
    return (
        c.startswith(root)
        & rest.contains(".gz")
        & ~rest.contains("projectviews")
        & ~rest.contains("sql")
    )

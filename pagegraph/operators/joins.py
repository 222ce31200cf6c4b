"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its values, that is sent to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its values take at most ``max_bytes``, else ``df``.

    Measuring is an extra job over ``df``, so callers pass small derived
    tables (one row per file or per request), which cost a fraction of the
    main scan.  Larger sides fall back to a shuffled join, where adaptive
    execution still splits skewed keys.
    """
    width = F.lit(0)
    for name, kind in df.dtypes:
        width = width + (F.coalesce(F.octet_length(name), F.lit(0)) if kind == "string" else 0) + 8
    size = df.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df

"""Title expressions: the lookup forms' normalisation and an ASCII test.

The lookup forms normalise what users type before they look it up:

1. remove leading Unicode white space;
2. turn every U+0020 space into ``_``;
3. in every maximal run of cased letters (Unicode Lu, Ll, Lt), make the first
   character title case and the rest lower case; other characters stay.

So ``new york`` becomes ``New_York``, `` NASA`` becomes ``Nasa`` and
``3d printing`` becomes ``3D_Printing``.  Stored titles are not normalised,
so a stored ``NASA`` can never be reached from the form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_RUNS = rf"[{_CASED}]+|[^{_CASED}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_title(c: Column | str) -> Column:
    """The lookup form's normalisation of one typed title (null stays null)."""
    text = F.translate(F.regexp_replace(_col(c), r"(?U)^\s+", ""), " ", "_")
    runs = F.regexp_extract_all(text, F.lit(f"({_RUNS})"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(f"^[{_CASED}]"), F.initcap(r)).otherwise(r),
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def is_ascii(c: Column | str) -> Column:
    """True when every code point is below 128; the empty string passes."""
    return ~_col(c).rlike(r"[^\x00-\x7F]")

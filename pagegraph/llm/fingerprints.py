"""Document fingerprints from closed syncmers over words.

A window of words is an anchor if its smallest word, by hash, stands at one of
its ends.  Whether a window is an anchor depends on its own words alone, so an
edit elsewhere in a text leaves the anchor in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 4
SKETCH_ANCHORS = 64


def word_numbers(text: Column) -> Column:
    """A hash of each run of characters other than ASCII white space; null has none."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def anchors(words: Column) -> Column:
    """The anchors of a text in order: an array of (place, hash).

    ``words`` is the array of its word hashes.  A text shorter than a window
    has one anchor made of all its words.
    """

    def anchor(first: Column, place: Column) -> Column:
        inner = [F.get(words, place + k) for k in range(1, WINDOW_WORDS)]
        at_edge = (first <= F.least(*inner)) | (inner[-1] <= F.least(first, *inner[:-1]))
        found = F.struct(place.alias("place"), F.hash(first, *inner).alias("hash"))
        return F.when(inner[-1].isNotNull() & at_edge, found)

    whole = F.struct(F.lit(0).alias("place"), F.hash(words).alias("hash"))
    return (
        F.when(F.size(words) >= WINDOW_WORDS, F.array_compact(F.transform(words, anchor)))
        .when(F.size(words) > 0, F.array(whole))
        .otherwise(F.array_compact(F.array(F.when(F.lit(False), whole))))
    )


def sketch(found: Column) -> Column:
    """The smallest distinct hashes of a text's anchors, a bounded sample of any text."""
    hashes = F.array_distinct(F.transform(found, lambda a: a["hash"]))
    return F.slice(F.array_sort(hashes), 1, SKETCH_ANCHORS)


def sketch_text(sketched: Column) -> Column:
    """A sketch as text: eight hex digits for each hash."""
    return F.array_join(
        F.transform(sketched, lambda h: F.lower(F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))),
        "",
    )


def fingerprint(found: Column) -> Column:
    """Sixteen hex digits that depend on every anchor of a text and its place."""
    return F.lower(F.lpad(F.hex(F.xxhash64(found)), 16, "0"))


def steps(found: Column) -> Column:
    """A number for each anchor, the next one and the distance between them.

    Texts share such a number where both anchors stand at the same offset to
    each other, wherever the passage lies in either text.  ``found`` should be
    a column of its own, as it is read once for each anchor.
    """

    def step(anchor: Column, at: Column) -> Column:
        following = F.get(found, at + 1)
        return F.xxhash64(anchor["hash"], following["hash"], following["place"] - anchor["place"])

    return F.array_distinct(F.transform(found, step))


def likeness(one: Column, two: Column) -> Column:
    """The share of steps between anchors that two texts have in common, from 0 to 1.

    Two texts without words are alike.
    """
    together = F.size(F.array_union(one, two))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(one, two)) / together)

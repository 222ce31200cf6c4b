"""Title normalisation against a plain-Python statement of the rule, on
generated text mixing scripts, digits, punctuation and white space."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagegraph.functions.titles import normalize_title

# Letters whose case mappings are one character to one character, digits,
# punctuation and white space, from Latin, Greek, Cyrillic and CJK text.
ALPHABET = (
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    "àáâäçèéêëíîïñóôöúûüÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"
    "αβγδεζηθλμπρστωΑΒΓΔΕΘΛΜΠΡΤΩжзийклмнЖЗИЙКЛМН"
    "東京山水月日0123456789_-'.,()\"!?&/ \t　 "
)
WHITE = set(" \t\n\x0b\x0c\r\x85\xa0     　") | {
    chr(c) for c in range(0x2000, 0x200B)
}


def expected(text: str) -> str:
    i = 0
    while i < len(text) and text[i] in WHITE:
        i += 1
    text = text[i:].replace(" ", "_")
    out, in_run = [], False
    for ch in text:
        cased = unicodedata.category(ch) in ("Lu", "Ll", "Lt")
        out.append((ch.lower() if in_run else ch.upper()) if cased else ch)
        in_run = cased
    return "".join(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40))
def test_normalize_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_title("t")).collect()]
    assert got == [expected(t) for t in texts]

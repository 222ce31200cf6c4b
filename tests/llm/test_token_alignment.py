"""Token alignment against a plain version that compares all bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pagegraph.llm import token_alignment
from pagegraph.llm.token_alignment import overlaps, token_links
from pagegraph.llm.vocabularies import PieceIds, vocabulary_path

SCHEMA = "doc_id bigint, text string, doc string, row string, pairs string"


def table(spark, rows):
    """Documents with extra columns whose names the alignment uses itself."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


ROWS = [
    (1, None), (2, ""), (3, "a"), (4, "The unfriendly neighbours' friendliness, 1234567 times."),
    (4, "same id"), (None, "no id"), (5, "Übergrößenträger été 🙂🙂 中文字 <s> <|endoftext|>"), (6, "two  spaces\n\n end "),
    (7, "zero\x00sign"), (8, "lorem ipsum unfriendly " * 3000), (9, "same id"), (10, "▁ bar"),
]


def plain_links(rows):
    a = Tokenizer.from_file(vocabulary_path(token_alignment.BYTE_LEVEL))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(token_alignment.PIECES))

    def a_bytes(token):
        signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in signs]
        return bytes(ord(c) if ord(c) < 256 else hidden[ord(c) - 256] for c in a.id_to_token(token))

    def b_bytes(token):
        piece = b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(token) else piece.replace("▁", " ").encode()

    links, groups = [], []
    for _, text in rows:
        whole = b" " + (text or "").encode()
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        parts_a, parts_b = [a_bytes(i) for i in a_ids], [b_bytes(i) for i in b_ids]
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            links.append([])
            groups.append([])
            continue
        owner_a = [i for i, p in enumerate(parts_a) for _ in p]
        owner_b = [j for j, p in enumerate(parts_b) for _ in p]
        links.append([(a_ids[i], b_ids[j]) for i, j in sorted(set(zip(owner_a, owner_b, strict=True)))])
        own, (ga, gb) = [], ([], [])
        for at in range(len(whole)):
            last_a = at + 1 == len(whole) or owner_a[at + 1] != owner_a[at]
            last_b = at + 1 == len(whole) or owner_b[at + 1] != owner_b[at]
            ga += [a_ids[owner_a[at]]] if last_a else []
            gb += [b_ids[owner_b[at]]] if last_b else []
            if last_a and last_b:
                own.append((ga, gb))
                ga, gb = [], []
        groups.append(own)
    count = Counter(link for own in links for link in own)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    out = []
    for (doc, _), own, parts in zip(rows, links, groups, strict=True):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in parts)
        out.append((doc, sum(len(x) for x, _ in parts), sum(len(y) for _, y in parts), len(parts), len(own),
                    sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own),
                    hashlib.sha256(text.encode()).hexdigest() if parts else ""))
    return Counter(out)


@pytest.mark.parametrize("frequent", [1 << 20, 8, 0])
def test_links_equal_plain_version(spark, monkeypatch, frequent):
    """With few or no frequent pairs, the join finds the counts."""
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    got = Counter(tuple(r) for r in token_links(table(spark, ROWS), "doc_id", "text").collect())
    assert got == plain_links(ROWS)


def test_no_texts_have_no_links(spark):
    assert token_links(table(spark, []), "doc_id", "text").collect() == []


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 3000), st.randoms())
def test_pieces_of_a_merge_fit_together(length, rng):
    rows = [sorted({length, *rng.choices(range(1, length + 1), k=rng.randint(0, length))}) for _ in "ab"]
    found = overlaps(*map(np.array, rows))
    owners = [[sum(e <= at for e in row) for at in range(length)] for row in rows] if length < 60 else [
        np.searchsorted(row, np.arange(length), "right").tolist() for row in rows]
    assert list(zip(found.a.tolist(), found.b.tolist(), strict=True)) == sorted(set(zip(*owners, strict=True)))
    common = sorted(set(rows[0]) & set(rows[1]))
    for row, groups in zip(rows, (found.a_groups, found.b_groups), strict=True):
        assert groups.tolist() == np.searchsorted(common, row).tolist()


def test_pieces_of_words_are_those_of_the_whole_text():
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        encoder = PieceIds(file.read())
    signs = random.Random(5)
    texts = ["", " ", "a ", "  two  spaces  "]
    texts += ["".join(signs.choices(" \t\nab1.é中　😀", k=signs.randrange(40))) for _ in range(3000)]
    ids, sizes = encoder.encode(texts)
    whole = encoder.processor.encode(texts)
    assert sizes.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]

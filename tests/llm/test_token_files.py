"""Token files: exact round trips, damaged blocks, and the coder on its own."""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagegraph.llm import range_coder, token_files
from pagegraph.llm.vocabularies import ByteLevelIds, vocabulary_path

SCHEMA = "doc_id bigint, text string, part string, number string, doc string"


def table(spark, rows):
    """Documents with extra columns whose names the files use themselves."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


ODD = [
    (5, None), (None, "no id"), (4, ""), (9, "a  b \n c <|endoftext|> #2 ok"), (9, "same id"),
    (9, "same id"), (-3, "é🙂 " * 9000 + "end"), (7, "x" * 50_000), (6, " lead and trail "),
]


def plain_corpus(rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(token_files.VOCABULARY))
    tokenizer.encode_special_tokens = True
    start, out = 0, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    return out


def test_files_hold_every_id_in_order(spark, tmp_dir):
    rows = ODD + [(i, f"text {i} " * (i % 40)) for i in range(20, 400)]
    path = os.path.join(tmp_dir, "corpus")
    token_files.write_token_files(table(spark, rows).repartition(5), path, "doc_id", "text")
    want = plain_corpus(rows)
    got = token_files.document_checksums(spark, path).orderBy("start").collect()
    assert [tuple(r) for r in got] == [w[:4] for w in want]
    pieces = token_files.read_token_pieces(spark, path).orderBy("start").collect()
    assert [i for p in pieces for i in p["token_ids"]] == [i for w in want for i in w[4]]
    assert len({p["start"] for p in pieces}) == len(pieces)


def test_a_damaged_block_is_an_error(spark, tmp_dir):
    whole, damaged = os.path.join(tmp_dir, "whole"), os.path.join(tmp_dir, "damaged")
    token_files.write_token_files(table(spark, ODD), whole, "doc_id", "text")
    wrong = F.expr("overlay(payload placing unhex('FFFF') from 9)")
    spark.read.parquet(whole).withColumn("payload", wrong).write.parquet(damaged)
    with pytest.raises(Exception, match="checksum"):
        token_files.document_checksums(spark, damaged).collect()


def test_no_documents_make_an_empty_corpus(spark, tmp_dir):
    path = os.path.join(tmp_dir, "none")
    token_files.write_token_files(table(spark, []), path, "doc_id", "text")
    assert token_files.document_checksums(spark, path).collect() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 5), st.integers(0, range_coder.MOST_IDS - 1)), max_size=300),
                max_size=6))
def test_blocks_of_any_ids_come_back(blocks):
    arrays = [np.array(b, np.int64) for b in blocks]
    back = range_coder.decode_blocks(range_coder.encode_blocks(arrays), [len(b) for b in blocks])
    assert [b.tolist() for b in back] == blocks


def test_repeated_ids_take_few_bits():
    block = np.tile(np.arange(500, 540), 100)
    assert len(range_coder.encode_blocks([block])[0]) * 8 < 2 * len(block)


def test_ids_beyond_the_limit_are_an_error():
    with pytest.raises(ValueError, match="between"):
        range_coder.encode_blocks([np.array([range_coder.MOST_IDS])])


@given(st.lists(st.integers(0, 50_000), max_size=40), st.lists(st.integers(0, 50_000), max_size=40))
def test_joined_checksums(one, two):
    first, second = np.array(one, np.int64), np.array(two, np.int64)
    both = range_coder.checksum(np.concatenate([first, second]))
    assert range_coder.joined_checksum(
        range_coder.checksum(first), range_coder.checksum(second), len(two)) == both


@cache
def byte_level_encoder():
    with open(vocabulary_path(token_files.VOCABULARY), encoding="utf-8") as file:
        return ByteLevelIds(file.read())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t \u0085\x1cab'sé1,.<|"), max_size=30), max_size=4))
def test_texts_in_parts_have_the_ids_of_the_whole(texts):
    encoder = byte_level_encoder()
    ids, lengths = encoder.encode(texts)
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]

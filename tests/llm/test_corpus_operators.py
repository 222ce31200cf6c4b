"""Corpus operators on small tables made up for these tests: odd rows, ties,
repeated rows, empty tables and extra columns with clashing names."""

from __future__ import annotations

import os
import random
import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from pagegraph.llm import (
    byte_pairs,
    components,
    exact_duplicates,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secret_scans,
    toxicity,
    training,
    url_filters,
)

SCHEMA = "doc_id bigint, text string, source string, score string, row string, size string"
WORDS = [f"{a}{b}" for a in ("ta", "ri", "mon", "sel", "vu") for b in ("ker", "lin", "dos", "pra")]


def sentence(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows):
    """Documents whose extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "a", "b", "c") for i, t, s in rows], SCHEMA)


ODD = [
    (1, None, "a"),
    (2, "", None),
    (3, "  \n", "a"),
    (4, sentence(1), "b"),
    (4, sentence(1), "b"),
    (5, sentence(1).replace(" ", "\n\t", 3), None),
    (6, sentence(1) + " end", "a"),
    (7, sentence(2, 30_000), "c"),
    (None, sentence(3), "c"),
    (8, "ein Wort", "c"),
]


def test_exact_duplicates_keep_one_row_of_each_group(spark):
    docs = table(spark, ODD)
    rows = exact_duplicates.exact_duplicates(docs, "doc_id", "text").collect()
    assert len(rows) == len(ODD)
    kept = {r["doc_id"]: r["kept"] for r in rows if r["doc_id"] != 4}
    assert kept == {1: True, 2: False, 3: True, 5: False, 6: True, 7: True, None: True, 8: True}
    assert sorted(r["kept"] for r in rows if r["doc_id"] == 4) == [False, True]
    assert {r["group_size"] for r in rows if r["keep_id"] == 4} == {3}
    left = exact_duplicates.without_exact_duplicates(docs, "doc_id", "text")
    assert left.columns == docs.columns
    assert left.count() == 7


def test_near_duplicates_link_chains_and_leave_others(spark):
    words = sentence(9, 200).split()
    chain = []
    for step in range(6):  # each text changes a few more words than the one before
        words = words[:]
        words[step * 30] = f"neu{step}"
        chain.append((100 + step, " ".join(words), "a"))
    rows = near_duplicates.near_duplicates(table(spark, ODD + chain), "doc_id", "text").collect()
    assert len(rows) == len(ODD) + len(chain)
    groups = {r["doc_id"]: r["group_id"] for r in rows}
    assert {groups[i] for i in range(100, 106)} == {100}
    assert groups[4] == groups[5] == groups[6] == 4
    assert groups[1] == groups[2] == groups[3] == 1
    assert groups[7] == 7 and groups[8] == 8
    assert sum(r["kept"] for r in rows if r["group_id"] == 4) == 1


def test_near_copies_are_found_among_many_texts_of_one_template(spark):
    template = " ".join(f"w{i}" for i in range(400))

    def filled(seed, n):
        """The template with n words of its own behind it."""
        return " ".join([template, *[f"own{seed}n{k}" for k in range(n)]])

    # Only the last two, with fewer words of their own, reach the similarity.
    rows = [(i, filled(i, 60 if i < 1000 else 45), "a") for i in range(1002)]
    found = near_duplicates.near_duplicates(table(spark, rows), "doc_id", "text").collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {i: min(i, 1000) for i in range(1002)}


def test_texts_unlike_each_other_do_not_meet_leader_after_leader(spark, monkeypatch):
    template = " ".join(f"w{i}" for i in range(400))
    rows = [(i, " ".join([template, *[f"own{i}n{k}" for k in range(60)]]), "a") for i in range(200)]
    passes, add_leaders = [], near_duplicates._with_leaders

    def counted(buckets, leaders, seed):
        passes.append(leaders)
        return add_leaders(buckets, leaders, seed)

    monkeypatch.setattr(near_duplicates, "_with_leaders", counted)
    found = near_duplicates.near_duplicates(table(spark, rows), "doc_id", "text").collect()
    assert all(r["group_size"] == 1 for r in found) and len(found) == 200
    assert passes == [1]


def test_repeated_passages_do_not_hide_equal_shingles(spark):
    rows = []
    for i in range(60):
        passage, rest = (" ".join(f"{c}{i}n{k}" for k in range(60)) for c in "pr")
        rows += [(i, f"{passage} {rest}", "a"), (1000 + i, f"{' '.join([passage] * 20)} {rest}", "a")]
    found = near_duplicates.near_duplicates(table(spark, rows), "doc_id", "text").collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {i: i % 1000 for i, _, _ in rows}


def test_components_match_a_walk_over_the_links(spark):
    pick = random.Random(5)
    links = [(pick.randrange(80), pick.randrange(80)) for _ in range(60)]
    links += [(0, i) for i in range(100, 140)]
    found = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    parent = {n: n for link in links for n in link if link[0] != link[1]}

    def top(n):
        return n if parent[n] == n else top(parent[n])

    for a, b in links:
        if a != b:
            parent[max(top(a), top(b))] = min(top(a), top(b))
    assert {r["node"]: r["component"] for r in found} == {n: top(n) for n in parent}


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, sentence(i, 5 + i % 40), "abcd"[i * i % 4]) for i in range(900)] + ODD
    docs = table(spark, rows)
    taken = mixing.mix_sources(docs, "doc_id", "text", "source").toPandas()
    assert len(taken) == len(rows)
    assert (taken["taken"] <= 3 * taken["size"]).all()
    by_source = taken.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first", "size": "max"}
    )
    assert by_source["target"].sum() == pytest.approx(taken["size"].sum())
    assert (by_source["target"] <= 3 * by_source["source_size"] + 1e-6).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= by_source["size"]).all()
    again = mixing.mix_sources(docs.repartition(5), "doc_id", "text", "source").toPandas()
    key = ["row_key", "copies"]
    assert taken[key].value_counts().equals(again[key].value_counts())
    mixed = mixing.mixed(docs, "doc_id", "text", "source")
    assert mixed.count() == taken["copies"].sum()


def test_mix_of_few_texts_comes_close_to_targets(spark):
    """One text holds most words of its source, and the others can make up for it."""
    lengths = [4000] + [100 + 7 * i for i in range(40)]
    rows = [(100 * s + i, sentence(i, n), f"s{s}") for s in range(6) for i, n in enumerate(lengths)]
    taken = mixing.mix_sources(table(spark, rows), "doc_id", "text", "source").toPandas()
    by_source = taken.groupby("source").agg({"taken": "sum", "target": "first", "size": "median"})
    assert (abs(by_source["taken"] - by_source["target"]) <= by_source["size"] / 2).all()
    assert (taken["taken"] <= 3 * taken["size"]).all()


def test_mix_takes_texts_as_often_as_their_share_says(spark):
    """Large texts are not preferred or avoided where small ones can make up for them."""
    rows = [(i, sentence(i, 60 if i % 24 == 0 else 20), f"s{i // 24:03}") for i in range(7200)]
    taken = mixing.mix_sources(table(spark, rows), "doc_id", "text", "source").toPandas()
    taken["share"] = taken["target"] / taken["source_size"]
    for _, alike in taken.groupby(["size", taken["share"].round(6)]):
        assert alike["copies"].mean() == pytest.approx(alike["share"].iloc[0], abs=0.15)


def test_byte_pairs_equal_the_public_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    tokens = byte_pairs.read_ranks(path)
    known = tiktoken.Encoding(
        "known",
        pat_str=byte_pairs.PIECES,
        mergeable_ranks={t: i for i, t in enumerate(tokens)},
        special_tokens={},
    )
    texts = [None, "", "Straße <|endoftext|>  \n\n x", "日本語 текст 123's", "a" * 5000, "  é" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = byte_pairs.encoded(docs, "text", path, check_column="same").orderBy("doc_id")
    for row in rows.collect():
        assert row["token_ids"] == known.encode_ordinary(row["text"] or "") and row["same"]
    back = byte_pairs.decoded(rows.drop("text"), "token_ids", path).orderBy("doc_id").collect()
    assert [r["text"] for r in back] == [t or "" for t in texts]


def test_perfect_hash_finds_its_keys_only():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_pairs.PerfectHash(keys)
    assert sorted(table.slots.tolist()) == list(range(3000))
    assert all(table.find(key) == i for i, key in enumerate(keys))
    assert table.find(b"x") is None


def test_license_markup_and_places(spark):
    texts = [
        None,
        "The MIT License, and again: mit-license!",
        "Copyright (c) 2020 Some Holder. All rights reserved.",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under some Apache License, Version 2.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = licenses.license_notices(docs, "doc_id", "text").orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["", "mit", "reserved", "apache,apache-2.0", "apache"]
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (2, 1, 5)
    assert rows[0]["n_words"] == 0 and rows[0]["first_word"] is None and rows[2]["score"] == 1.0
    with pytest.raises(ValueError):
        licenses.Automaton("[[all]] <<3>>")


def test_whole_licenses_need_their_conditions(spark):
    mit = re.sub("<<12>>", "The Authors", licenses.TEXTS["mit-text"].replace("[[including the next paragraph]]", ""))
    evil = mit.replace("the software is provided", "It shall be used for Good, not Evil. The software is provided")
    bsd = {n: licenses.TEXTS[f"bsd-{n}-clause-text"] for n in (2, 3, 4)}
    bsd = {n: re.sub(r"\[\[|\]\]", "", re.sub(r"<<\d+>>", "Some Holder", t)) for n, t in bsd.items()}
    gpl = files("pagegraph.llm").joinpath("license_texts", "gpl-3.0.txt").read_text("utf-8")
    texts = [mit.upper(), evil, bsd[2], bsd[3], bsd[4], gpl, gpl.replace("irrevocable", "revocable")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = licenses.license_notices(docs, "doc_id", "text").orderBy("doc_id").collect()
    labels = [set(r["labels"].split(",")) for r in rows]
    assert labels[0] == {"mit-grant", "mit-text"} and labels[1] == {"mit-grant"}
    assert labels[2:5] == [{"bsd-grant", f"bsd-{n}-clause-text"} for n in (2, 3, 4)]
    assert "gpl-3.0-text" in labels[5] and "gpl-3.0-text" not in labels[6]


def _compared(spark, rows):
    """Fingerprints and likeness of pairs of texts."""
    pairs = spark.createDataFrame(rows, "one string, two string")
    for c in ("one", "two"):
        pairs = pairs.withColumn(c, fingerprints.word_numbers(F.col(c)))
        pairs = pairs.withColumn(c, fingerprints.anchors(F.col(c)))
    one, two = F.col("one"), F.col("two")
    return pairs.select(
        (fingerprints.fingerprint(one) == fingerprints.fingerprint(two)).alias("same"),
        fingerprints.likeness(fingerprints.steps(one), fingerprints.steps(two)).alias("likeness"),
    ).collect()


def test_fingerprints_survive_edits(spark):
    text = sentence(4, 400)
    rows = [(text, text), (text, text[:1500] + sentence(77, 150)), (text, sentence(5, 400)), (None, "")]
    same, edited, other, empty = [r["likeness"] for r in _compared(spark, rows)]
    assert same == empty == 1.0 and 0.2 < edited < 0.9 and other < 0.2


def test_fingerprints_use_every_anchor_of_long_texts(spark):
    long, other = ([f"{c}{i}" for i in range(20_000)] for c in "ab")
    edits = [(long, [*long[:at], *other[:8], *long[at + 8 :]]) for at in range(500, 20_000, 2500)]
    passage = (long, [*other[:9000], *long[3000:3100], *other[9000:]])
    moved = (long, [*long[10_000:], *long[:10_000]])
    rows = [(" ".join(a), " ".join(b)) for a, b in [*edits, passage, moved]]
    *edited, shared, turned = _compared(spark, rows)
    assert all(not r["same"] and 0.99 < r["likeness"] < 1 for r in edited)
    assert 0 < shared["likeness"] < 0.01 and turned["likeness"] > 0.99


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://bad.test/x", None),
        (2, "http://one.test/a", link.format("http://bad.test/x")),
        (3, "http://two.test/b", '<meta http-equiv="refresh" content="0; url=http://one.test/a">'),
        (4, "http://good.test/", link.format("http://mixed.test/m")),
        (5, "http://mixed.test/m", link.format("http://bad.test/y")),
        (6, "http://bad.test/y", ""),
        (7, None, None),
        (8, "no host", None),
        (1, "http://bad.test/x", None),
    ]
    rules = spark.createDataFrame(
        [("bad.test", "/", "block"), ("good.test", "/", "allow")],
        "rule_host string, rule_path string, action string",
    )
    docs = spark.createDataFrame(pages, "page_id int, url string, html string")
    rows = url_filters.judge_pages(docs, rules, "page_id", "url", "html").collect()
    assert len(rows) == len(pages)
    blocked = {r["page_id"] for r in rows if r["verdict"] == "block"}
    assert blocked == {1, 2, 3, 6}


def test_links_with_escaped_ampersands_reach_their_alias(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://one.test/a", link.format("http://two.test/p?x=1&amp;y=2&#38;z=3")),
        (2, "http://two.test/p?x=1&y=2&z=3", link.format("http://bad.test/")),
    ]
    rules = spark.createDataFrame(
        [("bad.test", "/", "block")], "rule_host string, rule_path string, action string"
    )
    docs = spark.createDataFrame(pages, "page_id int, url string, html string")
    rows = url_filters.judge_pages(docs, rules, "page_id", "url", "html").collect()
    assert [r["verdict"] for r in rows] == ["block", "block"]


def test_rules_reach_pages_through_targets_without_rows(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://one.test/a", link.format("http://x.net/es/a")),
        (2, "http://x.net/es/b", link.format("http://one.test/b")),
        (3, "http://one.test/b", link.format("http://good.test/")),
        (4, "http://two.test/a/x", link.format("b.html")),
        (5, "http://two.test/a/b.html", link.format("http://x.net/es/c")),
        (6, "http://two.test/b.html", None),
        (7, "http://two.test/c/d/e?q=1", link.format("../../a/./b.html#top")),
        (8, "http://two.test/mail", link.format("mailto:someone")),
        (9, "http://two.test", link.format("a/b.html")),
    ]
    rules = spark.createDataFrame(
        [("net", "/es/", "block"), ("good.test", "/", "allow")],
        "rule_host string, rule_path string, action string",
    )
    docs = spark.createDataFrame(pages, "page_id int, url string, html string")
    rows = url_filters.judge_pages(docs, rules, "page_id", "url", "html").collect()
    assert {r["page_id"] for r in rows if r["verdict"] == "block"} == {1, 2, 4, 5, 7, 9}


def test_secrets_learn_from_labelled_findings(spark):
    pick = random.Random(3)  # the values below are made up, no real credentials

    def value(signs, n):
        return "".join(pick.choices(signs, k=n))

    rows = []
    for i in range(60):
        rows.append((i, f'{sentence(i, 8)} token = "{value("0123456789abcdef", 40)}" {sentence(i, 5)}'))
        rows.append((100 + i, f"{sentence(i, 8)} call {value('0123456789', 16)} {sentence(i, 5)}"))
    docs = spark.createDataFrame([*rows, (999, None), (998, "")], "doc_id int, text string")
    found = secret_scans.findings(docs, "doc_id", "text")
    labelled = found.where("doc % 2 = 0").withColumn("label", (F.col("doc") < 100).cast("int"))
    scored = secret_scans.secrets(docs, labelled, "doc_id", "text").collect()
    assert len(scored) == 120
    assert all(r["is_secret"] == (r["doc_id"] < 100) for r in scored)
    unlabelled = secret_scans.secrets(docs, labelled.limit(0), "doc_id", "text")
    assert {r["score"] for r in unlabelled.collect()} == {0.5}


def test_secrets_are_found_at_every_place(spark):
    key = "k3yA9xQ27bLmW04t"  # made up, no real credential
    text = f"Ä see .{key}== and token: '{key}'\n" + "é " * 40 + f"{key}."
    docs = spark.createDataFrame([(1, text), (2, "plain"), (3, None)], "doc_id int, text string")
    found = secret_scans.findings(docs, "doc_id", "text").orderBy("place").collect()
    assert [r["candidate"] for r in found] == [f"{key}==", key, key]
    for r in found:
        at, end = r["place"], r["place"] + len(r["candidate"])
        assert text[at:end] == r["candidate"]
        assert (r["before"], r["after"]) == (text[max(0, at - 40) : at], text[end : end + 40])


def test_keys_without_digits_are_candidates(spark):
    # The keys are made up, no real credentials.
    mixed, small, capitals = "qWmZkRtYpLsXvBnH", "qzjxkvwpmfhgtbrd", "QZJXKVWPMFHGTBRD"
    text = f"see {mixed}, x = '{capitals}', internationalization, password is {small}."
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    found = secret_scans.findings(docs, "doc_id", "text").orderBy("place").collect()
    assert [r["candidate"] for r in found] == [mixed, capitals, small]


def _labelled_texts():
    """Texts with made-up insults or broken words, and their labels."""
    texts, labels = [], []
    for i in range(240):
        words = sentence(i, 50).split()
        if i % 3 == 0:
            for k in range(4):
                words[(i * 7 + k * 11) % 50] = ("grobian", "lump")[k % 2]
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    return texts, np.array(labels)


def test_toxic_words_are_found_in_new_texts(spark):
    texts, labels = _labelled_texts()
    model = toxicity.fit(pa.array(texts[:180]), labels[:180])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts[180:], None, ""])],
                                 "doc_id int, text string, score string")
    rows = toxicity.scored(docs, "text", model).orderBy("doc_id").collect()
    assert [int(r["score"] >= 0.7) for r in rows] == [*labels[180:].tolist(), 0, 0]
    first = rows[0]
    spans = {first["text"].encode()[s["start"] : s["end"]].decode() for s in first["toxic_spans"]}
    assert spans == {"grobian", "lump"}


def test_chain_marginals_equal_a_sum_over_all_taggings():
    vocabulary = np.sort(toxicity.word_hashes(pa.array(["lump", "grobian"])).hashes)
    chain = toxicity.Chain(pa.array(["ja lump so so grobian nein"]), vocabulary)
    weights, bias, ties = np.array([1.5, 0.7]), -0.8, np.array([-0.5, 0.3, 0.9])
    scores = chain.scores(weights, bias)
    got, log_z = toxicity.marginals(chain, scores, bias, ties)
    plain = np.full(6, bias)
    plain[chain.at] = scores
    moves = {(0, 0): 0.0, (0, 1): ties[0], (1, 0): ties[1], (1, 1): ties[2]}
    total, toxic = 0.0, np.zeros(6)
    for tags in np.ndindex(*[2] * 6):
        weight = np.exp(sum(plain[i] * t + moves[((0, *tags)[i], t)] for i, t in enumerate(tags)))
        total += weight
        toxic += weight * np.array(tags)
    assert log_z == pytest.approx(np.log(total))
    assert got == pytest.approx((toxic / total)[chain.at])


def test_quality_separates_new_texts(spark):
    good = [sentence(i, 40) for i in range(120)]
    bad = [" ".join(f"{w}&&&" for w in sentence(500 + i, 40).split()) for i in range(120)]
    texts = [t for pair in zip(good, bad, strict=True) for t in pair]
    labels = np.tile([1, 0], 120)
    model = quality.fit(pa.array(texts[:160]), labels[:160])
    docs = spark.createDataFrame([(t,) for t in [*texts[160:], None]], "text string")
    scores = [r["score"] for r in quality.scored(docs, "text", model).collect()]
    assert [int(s >= 0.7) for s in scores[:-1]] == labels[160:].tolist()
    assert 0 <= scores[-1] <= 1


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert near_duplicates.near_duplicates(docs, "doc_id", "text").count() == 0
    assert exact_duplicates.exact_duplicates(docs, "doc_id", "text").count() == 0
    assert mixing.mix_sources(docs, "doc_id", "text", "source").count() == 0
    assert licenses.license_notices(docs, "doc_id", "text").count() == 0
    assert toxicity.without_toxic(table(spark, ODD), labels).count() == len(ODD)
    sample, prior = training.training_sample(docs, labels, "doc_id", "text", "quality")
    model = training.trained(sample, quality.fit)
    assert quality.scored(docs, "text", model, prior).count() == 0

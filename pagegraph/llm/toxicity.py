"""Toxic spans by a linear-chain conditional random field over words.

Each word is clean or toxic.  Its score for toxic is the sum of the weights of
its features (the word and its first letters), and neighbouring words are tied
by transition scores.  Words without a known feature all have the same score,
so a run of them is one power of a 2x2 matrix: the forward and backward passes
visit only the other words, and are exact all the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.tables import slices
from pagegraph.llm.training import held_out, sigmoid, trained, training_sample
from pagegraph.llm.words import Words, mix, word_hashes

PREFIXES = (4, 5, 6)
FEWEST_PLACES = 3
ITERATIONS = 40
PENALTY = 0.01
REJECTED = 0.7


def _features(words: Words) -> np.ndarray:
    """A line of feature hashes for each kind of feature; 0 where a word has none."""
    return np.vstack([words.hashes[None, :], words.prefixes])


def _pieces(texts: pa.Array) -> Iterator[tuple[pa.Array, int]]:
    at = 0
    for piece in slices([pa.RecordBatch.from_arrays([texts], ["text"])], 0):
        yield piece.column(0), at
        at += len(piece)


def toxic_features(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Features that mark toxic words, learned from labels of whole texts.

    A feature counts if its share of toxic texts is higher than chance
    explains, given how many features are tried.  It is counted once for each
    pair of neighbours it stands between, so that passages which many texts
    copy from each other count once.
    """
    found = [_feature_counts(texts, labels, line) for line in range(len(PREFIXES) + 1)]
    features, n, k = (np.concatenate(column) for column in zip(*found, strict=True))
    if not len(features):
        return np.zeros(0, np.uint64)
    share = min(max(float(labels.mean()), 1e-3), 1 - 1e-3)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = k * np.log(k / n / share)
        surprise += np.where(n > k, (n - k) * np.log((n - k) / n / (1 - share)), 0)
    strong = (k >= FEWEST_PLACES) & (k / n > (1 + share) / 2)
    return np.unique(features[strong & (2 * surprise > 2 * np.log(len(features)))])


def _feature_counts(texts: pa.Array, labels: np.ndarray, line: int) -> tuple[np.ndarray, ...]:
    """Features of one kind, in how many places each stands, and how many of these are toxic.

    One kind at a time bounds the memory: whole words, or first letters of one length.
    """
    seen = []
    for piece, at in _pieces(texts):
        words = word_hashes(piece, prefixes=PREFIXES[line - 1 : line] if line else ())
        around = np.zeros(len(words.hashes), np.uint64)
        around[1:] = words.hashes[:-1]
        around[:-1] += mix(words.hashes[1:])
        around = (around & ~np.uint64(1)) | labels[words.rows + at].astype(np.uint64)
        features = _features(words)[-1]
        seen.append(np.stack([features, around])[:, features > 0])
    if not seen:
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    features, around = np.concatenate(seen, axis=1)
    seen.clear()
    order = np.lexsort((around, features))
    features, around = features[order], around[order]
    new = np.ones(len(features), bool)
    new[1:] = (features[1:] != features[:-1]) | (around[1:] != around[:-1])
    features, toxic = features[new], (around[new] & np.uint64(1)).astype(float)
    starts = np.flatnonzero(np.append(True, features[1:] != features[:-1])) if len(features) else np.zeros(0, int)
    n = np.diff(np.append(starts, len(features))).astype(float)
    return features[starts], n, np.add.reduceat(toxic, starts) if len(starts) else n


class Chain:
    """The words with known features of many texts, by their place in each text."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray) -> None:
        words = word_hashes(texts, prefixes=PREFIXES)
        lines = _features(words)
        places = np.searchsorted(vocabulary, lines)
        places[places == len(vocabulary)] = 0
        known = vocabulary[places] == lines if len(vocabulary) else np.zeros(lines.shape, bool)
        self.at = np.flatnonzero(known.any(axis=0))
        self.known, self.places = known[:, self.at], places[:, self.at]
        self.rows = words.rows[self.at]
        self.starts, self.ends = words.starts[self.at], words.ends[self.at]
        counts = np.bincount(words.rows, minlength=len(texts))
        self.n_words = counts
        begin = np.concatenate([[0], np.cumsum(counts)])
        place = self.at - begin[self.rows]
        first = np.ones(len(self.at), bool)
        first[1:] = self.rows[1:] != self.rows[:-1]
        self.gaps = place - np.where(first, -1, np.roll(place, 1)) - 1
        self.n_rows = len(texts)
        # Words of the same turn in their texts are handled together.
        starts = np.flatnonzero(first)
        turn = np.arange(len(self.at)) - np.repeat(starts, np.diff(np.append(starts, len(self.at))))
        order = np.argsort(turn, kind="stable")
        self.turns = np.split(order, np.flatnonzero(np.diff(turn[order])) + 1) if len(order) else []
        self.tail = counts.copy()
        last = np.flatnonzero(np.append(first[1:], True)) if len(first) else starts
        self.tail[self.rows[last]] = counts[self.rows[last]] - place[last] - 1

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.where(self.known, weights[self.places], 0).sum(axis=0)


def _powers(matrix: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``matrix ** n`` for many n, each divided by the first eigenvalue to the n,
    and the logarithm of that divisor."""
    values, vectors = np.linalg.eig(matrix)
    order = np.argsort(-values.real)
    values, vectors = values.real[order], vectors.real[:, order]
    inverse = np.linalg.inv(vectors)
    main = np.outer(vectors[:, 0], inverse[0])
    rest = np.outer(vectors[:, 1], inverse[1])
    ratio = (values[1] / values[0]) ** n
    return main + ratio[:, None, None] * rest, n * np.log(values[0])


def marginals(
    chain: Chain, scores: np.ndarray, bias: float, ties: np.ndarray
) -> tuple[np.ndarray, float]:
    """The probability that each word is toxic, and the sum of log Z over texts.

    ``ties`` are the scores of clean-toxic, toxic-clean and toxic-toxic
    neighbours.  The word before a text counts as clean.
    """
    moves = np.exp(np.array([[0.0, ties[0]], [ties[1], ties[2]]]))
    plain = moves * np.array([1.0, np.exp(bias)])
    gaps, gap_scale = _powers(plain, chain.gaps)
    tails, tail_scale = _powers(plain, chain.tail)
    forward = np.tile([1.0, 0.0], (chain.n_rows, 1))
    reached = np.empty((len(scores), 2))
    log_z = float(gap_scale.sum() + tail_scale.sum())
    top = np.maximum(scores, 0)
    emit = np.stack([np.exp(-top), np.exp(scores - top)], axis=1)
    log_z += float(top.sum())
    for turn in chain.turns:
        row = chain.rows[turn]
        now = np.einsum("ni,nij->nj", forward[row], gaps[turn]) @ moves * emit[turn]
        size = now.sum(axis=1, keepdims=True)
        log_z += float(np.log(size).sum())
        forward[row] = reached[turn] = now / size
    log_z += float(np.log(np.einsum("ni,nij->n", forward, tails)).sum())
    backward = tails.sum(axis=2)
    out = np.empty(len(scores))
    for turn in reversed(chain.turns):
        row = chain.rows[turn]
        both = reached[turn] * backward[row]
        out[turn] = both[:, 1] / both.sum(axis=1)
        before = np.einsum("nij,nj->ni", gaps[turn], (emit[turn] * backward[row]) @ moves.T)
        backward[row] = before / before.sum(axis=1, keepdims=True)
    return out, log_z


def _tag_counts(chain: Chain, toxic: np.ndarray) -> np.ndarray:
    """How often the tags clean-toxic, toxic-clean and toxic-toxic are neighbours."""
    after_toxic = np.zeros(len(toxic), bool)
    after_toxic[1:] = toxic[:-1] & (chain.gaps[1:] == 0) & (chain.rows[1:] == chain.rows[:-1])
    both = int((toxic & after_toxic).sum())
    last = np.append(chain.rows[1:] != chain.rows[:-1], True)[: len(toxic)]
    ends_text = int((toxic & last & (chain.tail[chain.rows] == 0)).sum())
    n = int(toxic.sum())
    return np.array([n - both, n - both - ends_text, both], float)


def fit(texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Train tags on labelled words, then the step from tags to a text's score.

    Words of toxic texts are labelled toxic if they have a toxic feature, all
    others clean.  Ascent follows the exact gradient of the penalised
    likelihood for the features, and differences for the four other numbers.
    """
    vocabulary = toxic_features(texts, labels)
    weights, shared = np.zeros(max(1, len(vocabulary))), np.array([-3.0, -1.0, 0.0, 0.0])
    chains = [(Chain(piece, vocabulary), at) for piece, at in _pieces(texts)]
    rate_w, rate_s = np.zeros_like(weights), np.zeros(4)

    def likelihood(parts: np.ndarray) -> float:
        total = -PENALTY * float((parts**2).sum())
        for chain, at in chains:
            toxic = labels[at + chain.rows] == 1
            scores = chain.scores(weights, parts[0])
            total += scores[toxic].sum() + _tag_counts(chain, toxic) @ parts[1:]
            total -= marginals(chain, scores, parts[0], parts[1:])[1]
        return total

    for _ in range(ITERATIONS if len(vocabulary) else 0):
        slope = -2 * PENALTY * weights
        for chain, at in chains:
            toxic = labels[at + chain.rows] == 1
            chance, _ = marginals(chain, chain.scores(weights, shared[0]), shared[0], shared[1:])
            for known, places in zip(chain.known, chain.places, strict=True):
                slope += np.bincount(places[known], (toxic - chance)[known], len(weights))
        step = 1e-3 * np.eye(4)
        slope_s = np.array([likelihood(shared + s) - likelihood(shared - s) for s in step]) / 2e-3
        rate_w += slope**2
        rate_s += slope_s**2
        weights += 1.0 * slope / np.sqrt(rate_w + 1e-9)
        shared += 0.5 * slope_s / np.sqrt(rate_s + 1e-9)
    evidence = np.concatenate(
        [_evidence(chain, weights, shared)[1] for chain, _ in chains] or [np.zeros(0)]
    )
    return {
        "vocabulary": vocabulary,
        "weights": weights,
        "shared": shared,
        "link": _logistic(evidence, labels),
    }


def _evidence(chain: Chain, weights: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each known word's chance to be toxic, and their sum per text on a log scale."""
    chance, _ = marginals(chain, chain.scores(weights, shared[0]), shared[0], shared[1:])
    return chance, np.log1p(np.bincount(chain.rows, chance, minlength=chain.n_rows))


def _logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Intercept and slope of a logistic regression on one number, by Newton steps."""
    design = np.stack([np.ones(len(x)), x], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(design @ w)
        slope = design.T @ (labels - p) - 0.01 * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w += np.linalg.solve(curve, slope)
    return w


def scored(
    docs: DataFrame, text_column: str, model: dict[str, np.ndarray], prior: float = 0.0
) -> DataFrame:
    """``docs`` with ``score`` and ``toxic_spans``; columns of those names are replaced.

    The score says how likely a whole text is toxic.  The spans are the byte
    ranges (start, end) of words that are more likely toxic than clean, in the
    text's UTF-8 form.  Null and empty texts have no spans and a low score.
    """
    docs = docs.drop("score", "toxic_spans")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)
    pair = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in slices(batches, at):
            texts = batch.column(at)
            chain = Chain(texts, m["vocabulary"])
            chance, evidence = _evidence(chain, m["weights"], m["shared"])
            score = sigmoid(m["link"][0] + m["link"][1] * evidence + prior)
            lengths = np.array([0 if n is None else n for n in pa.compute.binary_length(texts).to_pylist()])
            begin = np.cumsum(lengths) - lengths
            toxic = chance > 0.5
            row = chain.rows[toxic]
            spans = pa.StructArray.from_arrays(
                [pa.array(chain.starts[toxic] - begin[row]), pa.array(chain.ends[toxic] - begin[row])],
                fields=list(pair),
            )
            offsets = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                [*batch.schema.names, "score", "toxic_spans"],
            )

    spans = F.lit(None).cast("array<struct<start:bigint,end:bigint>>")
    schema = docs.select("*", F.lit(0.0).alias("score"), spans.alias("toxic_spans")).schema
    return docs.mapInArrow(run, schema)


def toxicity_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels to learn from; a third of the ids is left out to measure the scores."""
    return spark.read.parquet(f"{root}/labels.parquet").where(~held_out("doc_id", 3, 1))


def trained_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (with doc_id, text) scored by a model trained on ``labels`` (doc_id, toxic)."""
    sample, prior = training_sample(docs, labels, "doc_id", "text", "toxic")
    return scored(docs, "text", trained(sample, fit), prior)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts score below the limit for rejection."""
    columns = docs.columns
    own = ["doc_id" if c == "doc_id" else "text" if c == "text" else f"c{i}" for i, c in enumerate(columns)]
    kept = trained_scores(docs.toDF(*own), labels).where(F.col("score") < REJECTED)
    return kept.select(*[F.col(a).alias(b) for a, b in zip(own, columns, strict=True)])


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, from labels of two thirds of the ids."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return trained_scores(documents, toxicity_labels(spark, root)).select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= REJECTED).cast("int").alias("predicted"),
        F.size("toxic_spans").alias("n_spans"),
    )

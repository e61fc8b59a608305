"""Toxicity of texts, scored by a small convolutional network over hashed word embeddings."""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gantry.llm.text import Kept

#: Most labelled documents that the model is fitted on.
TRAINING_DOCS = 8000
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
#: Fewest training documents in which a word's hash must occur to have an embedding of its own.
MIN_DOCS = 4
EPOCHS = 12
BATCH = 64
#: The score from which a text counts as toxic.
THRESHOLD = 0.7
TOKENS_AT_ONCE = 200_000
STRIPPED = string.punctuation + "«»„“”‘’¿¡…"


def _hash(word: str) -> int:
    return zlib.crc32(word.lower().strip(STRIPPED).encode("utf-8", "replace"))


@dataclass
class ToxicityModel:
    """Weights of the network, and the threshold of each language.

    ``rows`` maps a word's hash to its row in ``embedding``; row 0 stands for
    all other words and is zero. ``kernels[w]`` has the shape (width,
    dimensions, filters).
    """

    rows: dict[int, int]
    embedding: np.ndarray
    kernels: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    shift: float
    thresholds: dict[str, float]

    def tables(self) -> list[np.ndarray]:
        """What a word adds to every filter that sees it at its 1st, 2nd, ... place."""
        return [np.concatenate([self.embedding @ k[j] for k in self.kernels if len(k) > j], axis=1) for j in range(max(WIDTHS))]

    def activations(self, ids: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Filter values at every position; ids end with padding."""
        out = tables[0][ids] + self.bias
        for j, table in enumerate(tables[1:], 1):
            out[:-j, -table.shape[1] :] += table[ids[j:]]
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled, 0) @ self.weights + self.offset


def _encode(texts, rows: dict[int, int], memory: dict | None = None) -> list[np.ndarray]:
    """Embedding rows of each text's words, padded so that every filter fits."""
    known = memory if memory is not None else Kept(lambda w: rows.get(_hash(w), 0), 500_000)
    pad = [0] * max(WIDTHS)
    return [np.array([known[w] for w in (text or "").split()] + pad, np.int32) for text in texts]


def _pool(model: ToxicityModel, docs: list[np.ndarray], tables: list[np.ndarray]) -> np.ndarray:
    out, at = np.empty((len(docs), len(model.bias)), np.float32), 0
    while at < len(docs):
        to, size = at, 0
        while to < len(docs) and (size == 0 or size + len(docs[to]) <= TOKENS_AT_ONCE):
            size += len(docs[to])
            to += 1
        starts = np.cumsum([0] + [len(d) for d in docs[at : to - 1]])
        out[at:to] = np.maximum.reduceat(model.activations(np.concatenate(docs[at:to]), tables), starts, axis=0)
        at = to
    return out


def _start(texts: list[str], labels: np.ndarray, seed: np.random.Generator) -> ToxicityModel:
    """A model whose first embedding dimension holds how strongly a word goes with the label."""
    seen: dict[int, list[int]] = {}
    memory = Kept(_hash, 500_000)
    for text, label in zip(texts, labels, strict=True):
        for name in {memory[w] for w in (text or "").split()}:
            seen.setdefault(name, [0, 0])[int(label)] += 1
    names = [n for n, c in seen.items() if sum(c) >= MIN_DOCS]
    counts = np.array([seen[n] for n in names], float).reshape(-1, 2) + 0.5
    totals = np.bincount(labels, minlength=2) + 1.0
    odds = np.log(counts[:, 1] / (totals[1] - counts[:, 1] + 0.5)) - np.log(counts[:, 0] / (totals[0] - counts[:, 0] + 0.5))
    sure = odds / np.sqrt((1 / counts).sum(axis=1))
    embedding = seed.normal(0, 0.05, (len(names) + 1, DIMENSIONS))
    embedding[1:, 0] = np.clip(sure / 4, -2, 2)
    embedding[0] = 0
    kernels = [np.abs(seed.normal(0, 0.3, (w, DIMENSIONS, FILTERS))) for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    return ToxicityModel({n: i + 1 for i, n in enumerate(names)}, embedding.astype(np.float32), [k.astype(np.float32) for k in kernels],
                         np.zeros(size, np.float32), np.full(size, 0.1, np.float32), -1.0, 0.0, {})


def _gradients(model: ToxicityModel, docs: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean log loss, for embedding, kernels, bias, weights and offset; only pooled positions count."""
    tables, n = model.tables(), len(docs)
    values = [model.activations(d, tables) for d in docs]
    best = np.stack([v[: len(v) - max(WIDTHS) + 1].argmax(axis=0) for v in values])
    pooled = np.stack([v[b, np.arange(len(b))] for v, b in zip(values, best, strict=True)])
    error = (1 / (1 + np.exp(-model.logits(pooled))) - labels) / n
    back = error[:, None] * model.weights * (pooled > 0)
    to_embedding, to_kernels = np.zeros_like(model.embedding), []
    for k, kernel in enumerate(model.kernels):
        part, grad = slice(k * FILTERS, (k + 1) * FILTERS), np.zeros_like(kernel)
        for j in range(len(kernel)):
            ids = np.stack([d[b[part] + j] for d, b in zip(docs, best, strict=True)])
            grad[j] = np.einsum("nf,nfd->df", back[:, part], model.embedding[ids])
            np.add.at(to_embedding, ids, back[:, part, None] * kernel[j].T)
        to_kernels.append(grad)
    to_embedding[0] = 0
    return [to_embedding, *to_kernels, back.sum(axis=0), np.maximum(pooled, 0).T @ error, np.array(error.sum())]


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The midpoint between neighbouring scores that gives the highest F1."""
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    at = int(f1.argmax())
    after = scores[order[at + 1]] if at + 1 < len(order) else scores[order[at]] - 1
    return float((scores[order[at]] + after) / 2)


def train(texts: list[str], labels: list[int], langs: list[str | None], seed: int = 7) -> ToxicityModel:
    """Fit the network with Adam on four fifths of the texts and calibrate it on the rest.

    Calibration moves the scores so that ``THRESHOLD`` separates the held-back
    texts best; languages with at least 20 toxic ones get a threshold of
    their own. Without both labels, every score is 0.
    """
    y, random = np.array(labels, int), np.random.default_rng(seed)
    if len(set(labels)) < 2:
        model = _start([], np.zeros(0, int), random)
        model.weights[:] = 0
        model.offset = -1e3
        return model
    order = random.permutation(len(y))
    held, fit = order[: len(y) // 5], order[len(y) // 5 :]
    model = _start([texts[i] for i in fit], y[fit], random)
    docs = _encode(texts, model.rows)
    params = [model.embedding, *model.kernels, model.bias, model.weights, np.array(model.offset, float)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        random.shuffle(fit)
        for at in range(0, len(fit), BATCH):
            batch, step = fit[at : at + BATCH], step + 1
            model.offset = float(params[-1])
            for p, g, m, v in zip(params, _gradients(model, [docs[i] for i in batch], y[batch]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.offset = float(params[-1])
    if y[held].sum():
        logits = model.logits(_pool(model, [docs[i] for i in held], model.tables()))
        model.shift = float(np.log(THRESHOLD / (1 - THRESHOLD))) - _best_threshold(logits, y[held])
        scores = 1 / (1 + np.exp(-(logits + model.shift)))
        for lang in {langs[i] for i in held} - {None}:
            own = np.array([langs[i] == lang for i in held])
            if y[held][own].sum() >= 20:
                model.thresholds[lang] = _best_threshold(scores[own], y[held][own])
    return model


def score_texts(model: ToxicityModel, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Scores from 0 to 1 for batches of texts."""
    tables, memory = model.tables(), Kept(lambda w: model.rows.get(_hash(w), 0), 500_000)
    for texts in batches:
        if len(texts):
            logits = model.logits(_pool(model, _encode(texts, model.rows, memory), tables)).astype(float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits + model.shift, -500, 500))))
        else:
            yield pd.Series([], dtype=float)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training; a null key counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Train on at most ``training_docs`` labelled documents outside the held-out fold, drawn by a hash of their id."""
    drawn = (
        labels.filter(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    )
    rows = (
        docs.select("doc_id", "text", "lang").join(F.broadcast(drawn), "doc_id")
        .dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "toxic", "lang").toPandas()
    )
    return train(rows["text"].tolist(), rows["toxic"].tolist(), [x if isinstance(x, str) else None for x in rows["lang"]])


def _decision(docs: DataFrame, labels: DataFrame, training_docs: int) -> tuple[Column, Column]:
    """Columns of ``docs``: the score, and the threshold of the document's language."""
    model = fit_toxicity(docs, labels, training_docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return score_texts(shared.value, batches)

    threshold = F.lit(THRESHOLD)
    for lang, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col("lang") == lang, F.lit(value)).otherwise(threshold)
    return F.pandas_udf(run, "double")("text"), threshold


def toxicity_scores(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Toxicity of every document, learnt from those in ``labels``.

    Columns: ``doc_id``, ``held_out`` (kept from training), ``score`` (0 to 1),
    ``predicted`` (1 from a score of 0.7), ``lang_threshold``, calibrated by
    language, and ``rejected``, the decision by that threshold. Only the words
    of the text decide a score. Null texts count as empty; every input row
    gives a row, also where it repeats another.
    """
    score, threshold = _decision(docs, labels, training_docs)
    return docs.select("doc_id", held_out().alias("held_out"), threshold.alias("lang_threshold"), score.alias("score")).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "lang_threshold", (F.col("score") >= F.col("lang_threshold")).alias("rejected"))


def without_toxic(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """The rows of ``docs`` whose score stays under the threshold of their language."""
    score, threshold = _decision(docs, labels, training_docs)
    return docs.select(F.struct("*").alias("doc"), score.alias("score"), threshold.alias("limit")).filter("score < limit").select("doc.*")

"""Learned document quality: random-indexing word vectors and a small neural network.

Every word has a fixed random index vector.  A word's context vector is the
sum of the index vectors seen near it in the training texts, along with those
of its shape (which kinds of characters it has) and of whether it repeats a
recent word.  A text is the mean of its words' vectors.  A network with one
hidden layer turns that into a probability, calibrated by a temperature that
is chosen on texts kept back from training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.hashing import Texts
from rivulet.llm.training import fold, labelled_texts
from rivulet.llm.words import documents
from rivulet.session import ship_package
from rivulet.sources.tables import read_table

# Labelled texts of each class used for fitting, at most.
SAMPLE_ROWS = 3000
BUCKETS, SIZE, HIDDEN, NEAR = 1 << 13, 24, 16, 2
REPEAT_WITHIN = (1, 2, 64)

# Kinds of characters that make up a word's shape, one bit each.
_KINDS = np.full(256, 8, np.uint8)
for _bit, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789")):
    _KINDS[list(_chars)] = 1 << _bit
_KINDS[list(b".,;:'\"()-")] = 16
_KINDS[list(b"#*$%&|<>")] = 32
_KINDS[list(b"!?")] = 64
_KINDS[128:] = 1


class Model(NamedTuple):
    words: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple
    temperature: float


def _index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1 for words, shapes and repeats."""
    rng = np.random.default_rng(7)
    size = BUCKETS + 256 + len(REPEAT_WITHIN)
    return (rng.integers(-1, 2, (size, SIZE)) * (rng.random((size, SIZE)) < 0.5)).astype(np.float32)


INDEX = _index_vectors()


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, index vectors of shape and repeats for each word, and the bounds of the texts."""
    words, starts, ends, bounds = texts.words()
    if not len(words):
        return words.astype(np.int64), np.zeros((0, SIZE), np.float32), words, bounds
    cuts = np.stack([starts, np.minimum(ends, len(texts.bytes) - 1)], 1).ravel()
    shape = np.bitwise_or.reduceat(_KINDS[texts.bytes], cuts)[::2]
    about = INDEX[BUCKETS + shape.astype(np.int64)]
    for i, back in enumerate(REPEAT_WITHIN):
        about[back:][words[back:] == words[:-back]] += 4 * INDEX[BUCKETS + 256 + i]
    return (words % np.uint64(BUCKETS)).astype(np.int64), about, words, bounds


def _parts(column: pa.Array) -> Iterator[Texts]:
    """The column in parts of about a megabyte, as every word takes many numbers."""
    for first, last in Texts(column).slabs():
        yield Texts(column.slice(first, last - first))


def _context_vectors(column: pa.Array) -> np.ndarray:
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    for texts in _parts(column):
        ids, about, _, _ = _terms(texts)
        np.add.at(vectors, ids, about)
        for back in range(1, NEAR + 1):
            np.add.at(vectors, ids[back:], INDEX[ids[:-back]])
            np.add.at(vectors, ids[:-back], INDEX[ids[back:]])
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(length, 1)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean context vector and mean shape and repeat vector of each text; zeros without words."""
    return np.concatenate([np.zeros((0, 2 * SIZE), np.float32), *(_pool(t, vectors) for t in _parts(column))])


def _pool(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    ids, about, _, bounds = _terms(texts)
    out = np.zeros((len(texts), 2 * SIZE), np.float32)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        at = bounds[:-1][some]
        for half, values in ((slice(0, SIZE), vectors[ids]), (slice(SIZE, None), about)):
            out[some, half] = np.add.reduceat(values, at) / np.diff(bounds)[some, None]
    return out


def _forward(layers: Sequence[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, (hidden @ w2 + b2)[:, 0]


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def _train(x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3) -> tuple:
    """Gradient descent with momentum and scaling (Adam) on the log loss, classes weighted alike."""
    rng = np.random.default_rng(1)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    first, second = [0 * p for p in layers], [0 * p for p in layers]
    for step in range(1, steps + 1):
        hidden, logit = _forward(layers, x)
        error = ((_chance(logit) - y) * weight)[:, None]
        back = error @ layers[2].T * (1 - hidden ** 2)
        slopes = [x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
        for i, slope in enumerate(slopes):
            slope = slope + decay * layers[i] * (i % 2 == 0)
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit(texts: Sequence[str], labels: Sequence[int]) -> Model:
    """Fits vectors, network and temperature; without texts, every score is one half."""
    column, y = pa.array(texts, pa.string()), np.array(labels, float)
    vectors = _context_vectors(column)
    x = pooled(column, vectors).astype(float)
    mean, spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(2 * SIZE), np.ones(2 * SIZE))
    x = (x - mean) / spread
    back = np.arange(len(x)) % 5 == 0
    layers = _train(x[~back], y[~back])
    logit = _forward(layers, x[back])[1]

    def loss(temperature: float) -> float:
        p = np.clip(_chance(logit / temperature), 1e-6, 1 - 1e-6)
        return -float(np.mean(y[back] * np.log(p) + (1 - y[back]) * np.log(1 - p)))

    temperature = min(np.geomspace(0.25, 8, 31), key=loss) if back.any() else 1.0
    return Model(vectors, mean, spread, layers, float(temperature))


def score(df: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Adds ``name``: the probability, 0 to 1, that a text is good; null texts count as empty.

    An existing column of that name is replaced.
    """
    df = df.drop(name).withColumn(name, F.lit(0.0))
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            x = (pooled(batch.column(batch.schema.get_field_index(text)), m.words) - m.mean) / m.spread
            columns = batch.columns
            columns[-1] = pa.array(_chance(_forward(m.layers, x)[1] / m.temperature), pa.float64())
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return df.mapInArrow(scored, df.schema)


def document_quality(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = documents(spark, data_dir, "doc_id", "text")
    known = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).filter(fold("doc_id", 3) != 1)
    model = fit(*labelled_texts(docs, known, "quality", sample_rows))
    return score(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))

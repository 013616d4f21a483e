"""Quality of documents from their lines: a linear-chain conditional random field.

Every line with a word is described by a few binned measures of its own and of
the lines beside it. The chain's two states are good and bad; a document's score
is the mean probability of good, weighted by the length of the lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesta.llm.quality_rules import BYTE_CLASSES, CLASSES
from vesta.llm.shared import bounded_sample, written

# Upper edges of the bins of each measure of a line.
BINS = {
    "words": [2, 5, 15, 50], "word length": [2.5, 4, 7, 10], "distinct words": [0.2, 0.4, 0.6, 0.8],
    "upper": [0.01, 0.08, 0.2, 0.5], "digit": [0.001, 0.02, 0.1, 0.3], "symbol": [0.001, 0.02, 0.08, 0.2],
    "other mark": [0.001, 0.02, 0.08, 0.2], "stop": [0.001, 0.02, 0.05, 0.1], "seen before": [0.5],
}
WIDTH = 5
N_WEIGHTS = 3 * len(BINS) * WIDTH


@dataclass
class LineModel:
    """Weights of good over bad: by feature, and for each pair of neighbouring states (0 bad, 1 good)."""

    weights: np.ndarray
    steps: np.ndarray


def line_bins(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The bin of every measure for each line with a word, and the lines' lengths in bytes."""
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    if not lines:
        return np.zeros((0, len(BINS)), np.uint8), np.zeros(0)
    lengths = np.array([len(line) for line in lines])
    place = np.repeat(np.arange(len(lines)), lengths) * (len(CLASSES) + 1)
    counts = np.bincount(place + BYTE_CLASSES[np.frombuffer(b"".join(lines), np.uint8)],
                         minlength=len(lines) * (len(CLASSES) + 1)).reshape(len(lines), -1)
    words = [line.split() for line in lines]
    n_words, distinct = np.array([len(w) for w in words]), np.array([len(set(w)) for w in words])
    first: dict[bytes, int] = {}
    measures = {"words": n_words, "word length": lengths / n_words, "distinct words": distinct / n_words,
                "seen before": np.array([first.setdefault(line, i) < i for i, line in enumerate(lines)], float)}
    measures |= {name: counts[:, CLASSES.index(name)] / lengths for name in BINS if name in CLASSES}
    return np.stack([np.searchsorted(edges, measures[name]) for name, edges in BINS.items()], axis=1).astype(np.uint8), lengths


def features(bins: np.ndarray) -> np.ndarray:
    """Numbers of the features of each line, its own and its neighbours'; ``N_WEIGHTS`` where there is no neighbour."""
    own = bins + np.arange(len(BINS)) * WIDTH
    none = np.full((1, len(BINS)), N_WEIGHTS)
    block = len(BINS) * WIDTH
    return np.concatenate([own, np.concatenate([none, own[:-1] + block]), np.concatenate([own[1:] + 2 * block, none])], axis=1)


def marginals(good: np.ndarray, steps: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``good`` (chains, lines) holds each line's log weight of good over bad; ``mask``
    is false past a chain's end. Returns the probability of good for each line and
    the expected number of each step between states, summed over chains.
    """
    n, length = good.shape
    local = np.stack([np.ones_like(good), np.exp(np.clip(good, -30, 30))], axis=2)
    local /= local.sum(axis=2, keepdims=True)
    step = np.exp(steps)
    ahead, behind = np.empty((n, length, 2)), np.full((n, length, 2), 0.5)
    ahead[:, 0] = local[:, 0]
    for t in range(1, length):
        now = (ahead[:, t - 1, :, None] * step).sum(axis=1) * local[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = ((behind[:, t + 1] * local[:, t + 1])[:, None, :] * step).sum(axis=2)
        behind[:, t] = np.where(mask[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 0.5)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * step * (local * behind)[:, 1:, None, :]
    pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    return both[:, :, 1] / both.sum(axis=2), (pairs * mask[:, 1:, None, None]).sum(axis=(0, 1))


def padded(rows: list[np.ndarray], fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack feature tables of different lengths; the mask tells real lines."""
    length = max(map(len, rows))
    out = np.full((len(rows), length, 3 * len(BINS)), fill)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out, np.arange(length) < np.array([[len(r)] for r in rows])


def labelled_chains(labelled: DataFrame, id_col: str, text_col: str, label_col: str, lines: int) -> DataFrame:
    """The lines of every labelled text as chains of at most ``lines`` lines: id, number, label, features.

    Features look beyond the ends of a chain, so cutting a text loses only the step between two chains.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                numbers = features(line_bins(batch.column(2)[i].as_py())[0].astype(int)).astype(np.uint8)
                chains = [numbers[start:start + lines].tobytes() for start in range(0, len(numbers), lines)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[i].as_py()] * len(chains), pa.string()), pa.array(range(len(chains)), pa.int64()),
                     pa.array([batch.column(1)[i].as_py()] * len(chains), pa.int32()), pa.array(chains, pa.binary())],
                    names=["id", "number", "label", "features"])

    usable = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1))
    return usable.select(F.col(id_col).cast("string"), F.col(label_col).cast("int"), text_col).mapInArrow(
        run, "id string, number long, label int, features binary")


def fit_lines(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id",
              max_docs: int = 6000, max_chains: int = 12_000, max_lines: int = 200, rounds: int = 120,
              penalty: float = 2.0) -> LineModel:
    """Fit the field to documents labelled 1 (good) or 0; every line takes its document's label.

    Fits on hash samples: of about ``max_docs`` documents at most, and of about
    ``max_chains`` chains of up to ``max_lines`` of their lines. So the driver's memory
    has a bound, however long the documents are.
    """
    chains = written(labelled_chains(bounded_sample(labelled, id_col, max_docs), id_col, text_col, label_col, max_lines)
                     .withColumn("place", F.when(F.col("id").isNotNull(), F.struct("id", "number"))), "labelled-chains")
    sample = bounded_sample(chains, "place", max_chains).select("label", "features").collect()
    model = LineModel(np.zeros(N_WEIGHTS + 1), np.zeros((2, 2)))
    if not sample:
        return model
    rows = sorted(((np.frombuffer(r["features"], np.uint8).reshape(-1, 3 * len(BINS)), r["label"]) for r in sample),
                  key=lambda r: len(r[0]))
    chunks = [(*padded([r[0] for r in rows[i:i + 500]], N_WEIGHTS), np.array([r[1] for r in rows[i:i + 500]]))
              for i in range(0, len(rows), 500)]
    speed = [np.zeros(N_WEIGHTS + 1), np.zeros((2, 2))]  # running squares of the gradients, for step sizes
    for _ in range(rounds):
        gradient, expected = -penalty * model.weights, -penalty * model.steps
        for numbers, mask, labels in chunks:
            good, pairs = marginals(model.weights[numbers].sum(axis=2), model.steps, mask)
            missing = (labels[:, None] - good) * mask
            gradient = gradient + np.bincount(numbers.ravel(), np.repeat(missing.ravel(), numbers.shape[2]), N_WEIGHTS + 1)
            same = mask[:, 1:].sum(axis=1)
            expected = expected + np.diag([same[labels == 0].sum(), same[labels == 1].sum()]) - pairs
        gradient[N_WEIGHTS] = 0
        for part, slope, squares in ((model.weights, gradient, speed[0]), (model.steps, expected, speed[1])):
            squares *= 0.9
            squares += 0.1 * slope ** 2
            part += 0.05 * slope / (np.sqrt(squares) + 1e-6)
    return model


def score_text(text: str | None, model: LineModel) -> float:
    """Length-weighted probability that the lines of a text are good; 0 for a text without words."""
    bins, lengths = line_bins(text)
    if not len(bins):
        return 0.0
    good = model.weights[features(bins.astype(int))].sum(axis=1)[None]
    return float(np.average(marginals(good, model.steps, np.ones_like(good, bool))[0][0], weights=lengths))


def score_lines(docs: DataFrame, model: LineModel, threshold: float = 0.7, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on).

    Null texts and texts without words score 0. Rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [score_text(text.as_py(), shared.value) for text in batch.column(1)], pa.float64())], names=["doc_id", "score"])

    return (docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col]).mapInArrow(run, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))

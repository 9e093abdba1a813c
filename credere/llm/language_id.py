"""Language identification by a small convolutional network over bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over a window's bytes,
the highest response of each filter is kept, and a softmax layer turns these into a probability for
each language. The network is trained in NumPy on a bounded sample of labelled texts; a text's
prediction is the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.llm.text_arrays import text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Labelled texts that the network learns from at most.
TRAINING_TEXTS = 3_000


class ByteNetwork:
    """Filters as tables: a filter's weight for each byte value at each of its places."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _pooled(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each window, and where it stands."""
        pooled, at = [], []
        for table in self.tables:
            last = windows.shape[1] - len(table) + 1
            response = np.take(table[0], windows[:, :last], axis=0)
            for k in range(1, len(table)):
                response += np.take(table[k], windows[:, k : k + last], axis=0)
            if places:
                at.append(response.argmax(1))
            pooled.append(response.max(1))
        return np.maximum(np.concatenate(pooled, 1), 0), at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of probabilities for each window (rows of bytes)."""
        return self._softmax(self._pooled(windows)[0])

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 7) -> None:
        """Adam on the cross-entropy; rare languages weigh as much as frequent ones."""
        random = np.random.default_rng(seed)
        weight = (1 / np.bincount(labels, minlength=len(self.languages)).clip(1))[labels]
        weight = (weight / weight.mean()).astype(np.float32)
        parameters = [*self.tables, self.weights, self.bias]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(windows)), max(1, len(windows) // batch)):
                x = windows[rows]
                pooled, at = self._pooled(x, places=True)
                error = self._softmax(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error *= weight[rows, None] / len(rows)
                back = (error @ self.weights.T) * (pooled > 0)
                gradients = []
                for k, table in enumerate(self.tables):
                    gradient = np.zeros_like(table)
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for place in range(len(table)):
                        seen = np.take_along_axis(x, at[k] + place, 1)
                        np.add.at(gradient[place], (seen, np.arange(FILTERS)), part)
                    gradients.append(gradient)
                gradients += [pooled.T @ error, error.sum(0)]
                step += 1
                for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in windows padded with zeros, and the text number of each window."""
    counts = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(raw)) - np.repeat(offsets[:-1], np.diff(offsets))
    first = np.repeat(np.cumsum(counts) - counts, np.diff(offsets))
    windows = np.zeros((len(owner), WINDOW), np.uint8)
    windows[first + place // WINDOW, place % WINDOW] = raw
    return windows, owner


def train_network(labelled: DataFrame, texts: int = TRAINING_TEXTS, seed: int = 7) -> ByteNetwork:
    """A network that has learned from at most ``texts`` rows (``doc_id``, ``text``, ``lang``), chosen by hash.

    A piece of each text, from a place that its hash names, is learned in full and cut short, so that
    short texts are known as well. Rows with a NULL or empty text, or no label, are not used."""
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    chosen = F.xxhash64("doc_id", "text")
    start = F.pmod(chosen, F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int")
    share = min(1.0, 0.9 * texts / max(1, usable.count()))
    pieces = usable.where(F.pmod(F.xxhash64(chosen), F.lit(10**6)) < int(share * 10**6)).limit(texts)
    rows = sorted(pieces.select("lang", F.substring("text", start + 1, F.lit(WINDOW)).alias("piece")).collect())
    random = np.random.default_rng(seed)
    languages = sorted({r["lang"] for r in rows}) or ["und"]
    network = ByteNetwork(languages, seed)
    windows, labels = np.zeros((2 * len(rows), WINDOW), np.uint8), np.zeros(2 * len(rows), np.int64)
    for k in range(2 * len(rows)):
        size = WINDOW if k % 2 else int(random.integers(20, WINDOW))
        piece = np.frombuffer(rows[k // 2]["piece"].encode(), np.uint8)[:size]
        windows[k, : len(piece)], labels[k] = piece, languages.index(rows[k // 2]["lang"])
    if rows:
        network.fit(windows, labels, seed=seed)
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` (0 to 1), replacing columns of that name.

    A text that is NULL, empty or has no letter gets ``und`` with score 0. All windows of a text count
    alike, however long it is."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(letters.alias("has_letter"), "text", F.struct(*kept).alias("row"))
    result = docs.select(F.struct(*kept).alias("row")).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, "und"], object)
        for batch in batches:
            for part, raw, offsets in text_slices(batch, "text", 1 << 16):
                windows, owner = _windows(raw, offsets)
                total = np.zeros((len(part), len(network.languages)))
                for at in range(0, len(windows), 256):
                    np.add.at(total, owner[at : at + 256], network.probabilities(windows[at : at + 256]))
                mean = total / np.maximum(np.bincount(owner, minlength=len(part)), 1)[:, None]
                known = part.column(0).to_numpy(zero_copy_only=False)
                best = np.where(known, mean.argmax(1), len(network.languages))
                score = np.where(known, mean.max(1).clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(2), pa.array(names[best], pa.string()), pa.array(score)], names=["row", "lang_pred", "score"])

    return rows.mapInArrow(predict, result).select("row.*", "lang_pred", "score")


def rejection_score(held_out: DataFrame, network: ByteNetwork) -> float:
    """The score below which a text counts as being in none of the learned languages.

    That is half the smallest score among all labelled rows of ``held_out``, from which the network has not
    learned, that it names rightly; 0 if there are none."""
    labelled = held_out.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    least = predict_languages(labelled, network).where("lang_pred = lang").agg(F.min("score")).first()[0]
    return (least or 0.0) / 2

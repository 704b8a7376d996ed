"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's embedding is the sum of the hashed embeddings of the word and of its first letters, so an
unseen form of a known word is recognised. Filters of several widths slide over the embeddings; each
filter's largest value in the text feeds a logistic output. The model has a fixed size, whatever the
number of words or documents.

The classifier is fitted on a bounded, balanced sample of labelled texts; another part of the sample
calibrates it. The score itself never depends on the language. The threshold at which a document
counts as toxic does: it is chosen per language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.llm.words import NOT_ALPHANUMERIC, in_groups, read_words

_SLOTS = 1 << 17  # embeddings
_PREFIXES = (4, 5, 6)  # bytes of a word that have an embedding of their own
_FEWEST = 20  # toxic texts of a language from which it gets a threshold of its own
_CHUNK = 1 << 14  # words convolved at once


def word_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding slots of every word (one column for the word and each prefix), and each text's first word."""
    words = read_words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes = [words.hashes(), *(words.hashes(most) ^ np.uint64(most) for most in _PREFIXES)]
    return np.stack([(h % np.uint64(_SLOTS)).astype(np.int32) for h in hashes], axis=1), words.first


@dataclass
class Classifier:
    """Weights of the network and of its calibration."""

    dim: int = 8
    filters: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    seed: int = 7
    embedding: np.ndarray = field(init=False)
    kernels: list[np.ndarray] = field(init=False)
    output: np.ndarray = field(init=False)
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.embedding = rng.normal(0, 0.02, (_SLOTS, self.dim)).astype(np.float32)
        self.kernels = [rng.normal(0, 0.5, (w * self.dim, self.filters)).astype(np.float32) for w in self.widths]
        # The last weight is the bias.
        self.output = np.append(rng.normal(0, 0.3, len(self.widths) * self.filters), 0.0).astype(np.float32)

    def _unfolded(self, slots: np.ndarray) -> np.ndarray:
        """The embeddings of each word and those after it, as wide as the widest filter; zero past the end."""
        widest = max(self.widths)
        vectors = np.zeros((len(slots) + widest - 1, self.dim), np.float32)
        vectors[: len(slots)] = self.embedding[slots].sum(axis=1)
        return np.concatenate([vectors[k : k + len(slots)] for k in range(widest)], axis=1)

    def pooled(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest value in a text of at least one word, 0 at least, and the word where it begins."""
        best = np.zeros(len(self.output) - 1, np.float32)
        where = np.zeros(len(best), np.int64)
        for at in range(0, len(slots), _CHUNK):
            part = slots[at : at + _CHUNK + max(self.widths) - 1]
            wide = self._unfolded(part)[:_CHUNK]
            values = np.concatenate([wide[:, : len(k)] @ k for k in self.kernels], axis=1)
            top = values.argmax(axis=0)
            found = values[top, np.arange(len(best))]
            where = np.where(found > best, at + top, where)
            best = np.maximum(best, found)
        return best, where

    def logits(self, texts: list[str | None]) -> np.ndarray:
        """The uncalibrated output of each text; a text without words has the bias alone."""
        slots, first = word_slots(texts)
        features = [self.pooled(slots[a:b])[0] if b > a else np.zeros(len(self.output) - 1) for a, b in zip(first[:-1], first[1:], strict=True)]
        return np.array(features).reshape(len(texts), -1) @ self.output[:-1] + self.output[-1]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated scores from 0 to 1."""
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.logits(texts) + b, -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 16, rate: float = 0.08) -> None:
        """Train all weights by AdaGrad on the logistic loss, in which both classes weigh the same."""
        rng = np.random.default_rng(self.seed)
        slots, first = word_slots(texts)
        share = max(labels.mean(), 1e-6)
        weights = np.where(labels == 1, 0.5 / share, 0.5 / max(1 - share, 1e-6))
        names = ["embedding", "output", *range(len(self.kernels))]
        squares = {n: np.full_like(self.kernels[n] if isinstance(n, int) else getattr(self, n), 1e-3) for n in names}
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                grads = [np.zeros_like(k) for k in self.kernels]
                out_grad = np.zeros_like(self.output)
                touched, moves = [], []
                for i in order[at : at + batch]:
                    own = slots[first[i] : first[i + 1]]
                    best, where = self.pooled(own) if len(own) else (np.zeros(len(self.output) - 1, np.float32), None)
                    logit = best @ self.output[:-1] + self.output[-1]
                    error = weights[i] * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[i]) / batch
                    out_grad += error * np.append(best, 1).astype(np.float32)
                    for f in np.flatnonzero(best > 0):
                        k, column = divmod(f, self.filters)
                        run = own[where[f] : where[f] + self.widths[k]]
                        vectors = self.embedding[run].sum(axis=1)
                        back = error * self.output[f]
                        grads[k][: vectors.size, column] += back * vectors.ravel()
                        to_words = back * self.kernels[k][: vectors.size, column].reshape(-1, self.dim)
                        touched.append(run.ravel())
                        moves.append(np.repeat(to_words, run.shape[1], axis=0))
                for k, g in enumerate(grads):
                    squares[k] += g * g
                    self.kernels[k] -= rate * g / np.sqrt(squares[k])
                squares["output"] += out_grad**2
                self.output -= rate * out_grad / np.sqrt(squares["output"])
                if touched:
                    rows, place = np.unique(np.concatenate(touched), return_inverse=True)
                    total = np.zeros((len(rows), self.dim), np.float32)
                    np.add.at(total, place, np.concatenate(moves))
                    squares["embedding"][rows] += total**2
                    self.embedding[rows] -= rate * total / np.sqrt(squares["embedding"][rows])

    def calibrate(self, texts: list[str], labels: np.ndarray, langs: list[str | None], at: float) -> None:
        """Scale the score so that the best threshold over all texts is ``at``; then choose one per language."""
        logits = self.logits(texts)
        spread = max(float(logits.std()), 1e-6)
        middle = best_threshold(logits, labels)
        self.scale = (3 / spread, float(np.log(at / (1 - at))) - 3 / spread * middle)
        scores = self.scores(texts)
        by_lang = pd.DataFrame({"lang": langs, "score": scores, "label": labels}).groupby("lang")
        self.thresholds = {
            str(lang): best_threshold(g["score"].to_numpy(), g["label"].to_numpy(), at) for lang, g in by_lang if g["label"].sum() >= _FEWEST
        }


def best_threshold(scores: np.ndarray, labels: np.ndarray, default: float | None = None) -> float:
    """The threshold with the best F0.5, which counts a false alarm twice as much as a miss.

    It lies in the middle of the gap between two scores; ``default`` is kept if it is as good as any.
    """
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(labels[order])
    quality = hits / (np.arange(1, len(ranked) + 1) + labels.sum() / 4)
    quality[:-1][ranked[:-1] == ranked[1:]] = -1  # equal scores fall on one side together
    at = int(quality.argmax())
    if default is not None and (above := int((scores >= default).sum())) and quality[above - 1] >= quality[at]:
        return default
    return float((ranked[at] + ranked[min(at + 1, len(ranked) - 1)]) / 2)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500, threshold: float = 0.3) -> Classifier:
    """Fit a classifier on documents with a label ``toxic`` of 0 or 1.

    ``labels`` holds ``doc_id`` and ``toxic``. A sample of at most ``per_class`` toxic and twice as many
    other labels is chosen by a hash of the id; their texts are fetched whole, and a third of them serves
    the calibration. ``threshold`` is the score from which a text counts as toxic, unless its language has
    a better one. Labels without a document and null texts are left out. Without both classes nothing can
    be learned, and every text scores next to 0.
    """
    order, limits = F.xxhash64("doc_id"), {1: per_class, 0: 2 * per_class}
    chosen = [labels.where(F.col("toxic") == c).select("doc_id", "toxic").orderBy(order).limit(n) for c, n in limits.items()]
    texts = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").orderBy(order).limit(3 * per_class).toPandas()
    model = Classifier()
    toxic = sample["toxic"].to_numpy(np.int64)
    kept_back = np.arange(len(sample)) % 3 == 0
    if len(np.unique(toxic[~kept_back])) < 2:
        model.scale = (0.0, -30.0)
        return model
    text, lang = sample["text"].to_numpy(), sample["lang"].to_numpy()
    model.fit(list(text[~kept_back]), toxic[~kept_back])
    model.calibrate(list(text[kept_back]), toxic[kept_back], list(lang[kept_back]), threshold)
    return model


def toxicity_score(text: Column, model: Classifier) -> Column:
    """The model's score of a text column, from 0 to 1; null and empty texts have a score too."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        groups = in_groups(texts.str.len().fillna(0).astype(int))
        return pd.Series(np.concatenate([model.scores(texts.iloc[part].tolist()) for part in groups]))

    return score(text)


def toxicity_threshold(lang: Column, model: Classifier, default: float = 0.3) -> Column:
    """The score from which a text in this language counts as toxic; ``default`` where none was learned."""
    known = [F.lit(x) for pair in model.thresholds.items() for x in pair]
    return F.coalesce(F.create_map(*known)[lang], F.lit(default)) if known else F.lit(default)

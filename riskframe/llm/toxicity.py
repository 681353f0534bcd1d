"""Score documents for toxicity with subword embeddings under a linear softmax.

A word's vector is the mean of its character n-grams' vectors, a passage's the
mean of its words', and a document is as toxic as its worst passage.
Embeddings and softmax are fitted together, so a misspelt insult, or one with
an ending never seen before, gets most of its vector from the n-grams it shares
with known forms.
"""

from __future__ import annotations

import pickle
import re
from functools import lru_cache
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import keep_rows, per_document
from riskframe.llm.words import WordTable, sample_by_label

#: Documents of each label, and the most characters of one, that a model learns from; many clean ones keep it from
#: finding fault with them.
SAMPLE_TOXIC = 600
SAMPLE_CLEAN = 5000
SAMPLE_CHARS = 20_000
#: Words in a passage.
PASSAGE = 16
#: An n-gram teaches the model when at least so many sampled documents have it, in whatever words.
MIN_DOCUMENTS = 5
BUCKETS = 1 << 18
WIDTH = 8
STEPS = 100
LEARNING_RATE = 0.2
DECAY = 3e-5
SIZES = (3, 4, 5)
#: A document is toxic from this score.
THRESHOLD = 0.5
LETTERS = re.compile(r"[^\W\d_]+")


def subwords(word: str) -> list[int]:
    """Buckets of a bordered word and of its character n-grams."""
    bordered = f"<{word}>"
    parts = [bordered, *(bordered[at : at + size] for size in SIZES for at in range(len(bordered) - size + 1))]
    return [crc32(part.encode()) % BUCKETS for part in parts]


class ToxicityModel:
    """Bucket embeddings and softmax weights, fitted to (label, text) pairs with labels "0" and "1"."""

    def __init__(self, samples: list[tuple[str, str]], steps: int = STEPS) -> None:
        self.buckets = [0.0] * BUCKETS
        self.weights, self.bias = np.zeros((WIDTH, 2)), np.zeros(2)
        self.labels = {label for label, _ in samples}
        if self.labels == {"0", "1"}:
            self.fit(samples, steps)

    def fit(self, samples: list[tuple[str, str]], steps: int) -> None:
        """Minimise the cross-entropy of each document's worst passage by Adam over the whole sample."""
        numbers: dict[str, int] = {}
        texts = [
            np.array([numbers.setdefault(word, len(numbers)) for word in LETTERS.findall(text.lower())], np.int64)
            for _, text in samples
        ]
        parts = [np.array(subwords(word), np.int32) for word in numbers]
        spread = np.zeros(BUCKETS, np.int64)
        for words in texts:
            if len(words):
                spread[np.unique(np.concatenate([parts[word] for word in np.unique(words)]))] += 1
        taught = spread >= MIN_DOCUMENTS

        # Words by passage, passages by document, and taught n-gram buckets by word.
        sizes = np.array([len(words) // PASSAGE + 1 for words in texts])
        passage_document = np.repeat(np.arange(len(texts)), sizes)
        firsts = np.cumsum(sizes) - sizes
        word = np.concatenate(texts)
        word_passage = np.concatenate([first + np.arange(len(words)) // PASSAGE for first, words in zip(firsts, texts, strict=True)])
        lengths = np.array([len(part) for part in parts], np.int64)
        part_word = np.repeat(np.arange(len(parts)), lengths)
        part_bucket = np.concatenate([np.zeros(0, np.int32), *parts])
        del parts
        part_word, part_bucket = part_word[taught[part_bucket]], (np.cumsum(taught) - 1)[part_bucket[taught[part_bucket]]]
        buckets = np.flatnonzero(taught)

        truth = np.array([label == "1" for label, _ in samples], float)
        random = np.random.default_rng(7)
        embeddings = random.normal(0, 0.01, (len(buckets), WIDTH))
        self.weights = random.normal(0, 0.1, (WIDTH, 2))
        adam = Adam([embeddings, self.weights, self.bias])
        # With two labels only the difference of their weights counts, so one number for each n-gram, word and passage
        # gives the same slopes as whole vectors.
        for _ in range(steps):
            towards = self.weights[:, 1] - self.weights[:, 0]
            words = np.bincount(part_word, (embeddings @ towards)[part_bucket], len(lengths)) / lengths
            passages = np.bincount(word_passage, words[word], len(passage_document)) / PASSAGE
            worst = np.lexsort((passages, passage_document))[np.cumsum(sizes) - 1]
            error = (1 / (1 + np.exp(-(passages[worst] + self.bias[1] - self.bias[0]))) - truth) / len(samples)
            passage_slope = np.zeros(len(passages))
            passage_slope[worst] = error / PASSAGE
            word_slope = np.bincount(word, passage_slope[word_passage], len(lengths)) / lengths
            slope = np.bincount(part_bucket, word_slope[part_word], len(buckets))
            weight_slope = slope @ embeddings
            adam.step(
                np.outer(slope, towards) + DECAY * embeddings,
                np.stack([-weight_slope, weight_slope], axis=1) + DECAY * self.weights,
                np.array([-error.sum(), error.sum()]),
            )
        for bucket, power in zip(buckets, embeddings @ (self.weights[:, 1] - self.weights[:, 0]), strict=True):
            self.buckets[bucket] = float(power)

    def piece_power(self, pieces: list[str]) -> np.ndarray:
        """How far the words of each piece of text without white space move a passage towards toxic.

        The softmax is linear in a word's vector, so each bucket's share of it
        is worked out once, after the fit.
        """
        totals = np.zeros((len(pieces), 1))
        for at, piece in enumerate(pieces):
            for word in LETTERS.findall(piece):
                parts = subwords(word)
                totals[at] += sum(map(self.buckets.__getitem__, parts)) / len(parts)
        return totals

    def score(self, powers: np.ndarray) -> float:
        """The worst passage's probability of being toxic, from the powers of a document's words."""
        if self.labels != {"0", "1"}:
            return float(self.labels == {"1"})
        passages = np.add.reduceat(powers, np.arange(0, len(powers), PASSAGE)) if len(powers) else np.zeros(1)
        return float(1 / (1 + np.exp(-(passages.max() / PASSAGE + self.bias[1] - self.bias[0]))))


class Adam:
    """Moves values against their slopes, each by its own pace."""

    def __init__(self, values: list[np.ndarray]) -> None:
        self.values, self.steps = values, 0
        self.means, self.squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def step(self, *slopes: np.ndarray) -> None:
        self.steps += 1
        for value, slope, mean, square in zip(self.values, slopes, self.means, self.squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            pace = np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8
            value -= LEARNING_RATE * mean / (1 - 0.9**self.steps) / pace


@lru_cache(maxsize=1)
def loaded(model: bytes) -> tuple[ToxicityModel, WordTable]:
    """A model and the words that this Python worker has looked up in it."""
    toxicity_model = pickle.loads(model)
    return toxicity_model, WordTable(1, toxicity_model.piece_power)


class Scorer:
    """Scores texts with a model that was broadcast."""

    def __init__(self, documents: DataFrame, model: ToxicityModel) -> None:
        self.shipped = documents.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def __call__(self, texts: list[str]) -> list[float]:
        model, table = loaded(self.shipped.value)
        return [model.score(table.values(text)[:, 0]) for text in texts]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    most_toxic: int = SAMPLE_TOXIC,
    most_clean: int = SAMPLE_CLEAN,
    max_chars: int = SAMPLE_CHARS,
) -> ToxicityModel:
    """Learn from `doc_id, text` of a bounded sample with a 0 or 1 in `toxic` of `labels`.

    Without documents of both labels, every text gets the one label that there
    is, or 0.
    """
    labelled = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    return ToxicityModel(sample_by_label(labelled, documents, {"0": most_clean, "1": most_toxic}, max_chars))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `doc_id, score, predicted` for each document; null and empty texts are scored as ones without words."""
    scorer = Scorer(documents, model)

    def score(texts: list[str]) -> list[tuple[float, int]]:
        return [(score, int(score >= THRESHOLD)) for score in scorer(texts)]

    return per_document(documents, score, "score double, predicted int", id_col, text_col)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Return the rows, with all their columns, whose texts are not toxic."""
    scorer = Scorer(documents, model)
    return keep_rows(documents, lambda texts: [score < THRESHOLD for score in scorer(texts)], text_col)

"""Name the language of documents by their words, or by parts of words not seen before.

A known word counts with the logarithm of its frequency in each language.  An
unknown one is divided into its character n-grams, of the longest length of
which the languages know any, then the next shorter, and so on; a step to a
shorter length costs every language alike.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import per_document
from riskframe.llm.words import WordTable, sample_by_label

#: Documents of each language, and the most characters of one, that a model learns from.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_CHARS = 20_000
LONGEST = 5
#: A word is known when the sample holds it so many times.
MIN_WORD = 3
#: What a language without a word or n-gram gets, in occurrences.
SMOOTHING = 0.1
UNDETERMINED = "und"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LETTERS = re.compile(r"[^\W\d_]+")


def ngrams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between its borders."""
    bordered = f"<{word}>"
    return [bordered[at : at + size] for at in range(len(bordered) - size + 1)]


class NgramRows:
    """The rows of numbers of character n-grams of one length, found by the n-grams' hashes."""

    def __init__(self, size: int, rows: Mapping[str, list[float]]) -> None:
        self.size = size
        hashes = self.hashes(np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32).astype(np.uint64))[::size]
        order = np.argsort(hashes)
        self.known, self.rows = hashes[order], np.array(list(rows.values()))[order]

    def hashes(self, letters: np.ndarray) -> np.ndarray:
        """A hash of the n-gram that begins at each letter."""
        mixed = np.zeros(max(len(letters) - self.size + 1, 0), np.uint64)
        for at in range(self.size):
            mixed = mixed * MULTIPLIER + letters[at : at + len(mixed)]
        return mixed

    def sums(self, letters: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word the sum of its known n-grams' rows, and their number; `word` tells whose each letter is."""
        whole = np.flatnonzero(word[: len(word) - self.size + 1] == word[self.size - 1 :]) if len(word) >= self.size else []
        if not len(whole) or not len(self.known):
            return np.zeros((n_words, 1)), np.zeros(n_words, np.int64)
        hashes = self.hashes(letters)[whole]
        places = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[places] == hashes
        owner, rows = word[whole[hit]], self.rows[places[hit]]
        return np.stack([np.bincount(owner, column, n_words) for column in rows.T], axis=1), np.bincount(owner, minlength=n_words)


class LanguageModel:
    """Log frequencies of words and of character n-grams in each language."""

    def __init__(self, samples: list[tuple[str, str]]) -> None:
        counts: dict[str, Counter[str]] = defaultdict(Counter)
        for language, text in samples:
            counts[language].update(LETTERS.findall(text.lower()))
        self.languages = sorted(counts)
        parts = [{language: Counter() for language in self.languages} for _ in range(LONGEST)]
        for language, words in counts.items():
            for word, n in words.items():
                for size in range(1, LONGEST + 1):
                    for part in ngrams(word, size):
                        parts[size - 1][language][part] += n
        known = self.frequencies(counts, MIN_WORD)
        # Unknown words have a row of their own, which their n-grams replace.
        self.words = dict(zip(known, range(1, len(known) + 1), strict=True))
        self.word_rows = np.array([[0.0] * len(self.languages), *known.values()])
        self.parts = [NgramRows(size, self.frequencies(part, 1)) for size, part in enumerate(parts, 1)]

    def frequencies(self, counts: dict[str, Counter[str]], least: int) -> dict[str, list[float]]:
        """Smoothed log frequency in each language of what occurs `least` times in all."""
        every = sum(counts.values(), Counter())
        totals = [sum(counts[language].values()) + SMOOTHING * (len(every) + 1) for language in self.languages]
        return {
            key: [math.log((counts[language][key] + SMOOTHING) / total) for language, total in zip(self.languages, totals, strict=True)]
            for key, n in every.items()
            if n >= least
        }

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The score of each word in each language."""
        places = np.array([self.words.get(word, 0) for word in words], np.int64)
        scores = self.word_rows[places]
        unknown = np.flatnonzero(places == 0)
        text = "".join(f"<{words[at]}>" for at in unknown)
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        word = np.repeat(unknown, [len(words[at]) + 2 for at in unknown])
        for part in reversed(self.parts):
            totals, found = part.sums(letters, word, len(words))
            scores[found > 0] = totals[found > 0] / found[found > 0, None]
            still = found[word] == 0
            letters, word = letters[still], word[still]
        return scores

    def piece_scores(self, pieces: list[str]) -> np.ndarray:
        """Scores and number of the words in each piece of text without white space."""
        words = [[piece] if piece.isalpha() else LETTERS.findall(piece) for piece in pieces]
        piece = np.repeat(np.arange(len(pieces)), [len(inside) for inside in words])
        scores = self.word_scores(list(chain.from_iterable(words)))
        columns = [*scores.T, np.ones(len(scores))]
        return np.stack([np.bincount(piece, column, len(pieces)) for column in columns], axis=1)

    def predict(self, scores: np.ndarray) -> tuple[str, float]:
        """The likeliest language, the first by name on a tie, and its share of the likelihood."""
        if not self.languages or not scores[-1]:
            return UNDETERMINED, 0.0
        likelihoods = np.exp(scores[:-1] - scores[:-1].max())
        best = int(likelihoods.argmax())
        return self.languages[best], float(likelihoods[best] / likelihoods.sum())


@lru_cache(maxsize=1)
def loaded(model: bytes) -> tuple[LanguageModel, WordTable]:
    """A model and the words that this Python worker has scored by it."""
    language_model = pickle.loads(model)
    return language_model, WordTable(len(language_model.languages) + 1, language_model.piece_scores)


def fit_languages(
    documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, max_chars: int = SAMPLE_CHARS
) -> LanguageModel:
    """Learn from `doc_id, text, lang` of a bounded sample; rows with a null lang or text are left out."""
    labelled = documents.select("doc_id", F.col("lang").alias("label"))
    return LanguageModel(sample_by_label(labelled, documents, per_language, max_chars))


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `doc_id, lang_pred, score` for each document.

    A text that is null or has no letter, and any text if the model has learned
    no language, is `und` with score 0.
    """
    session = documents.sparkSession
    shipped = session.sparkContext.broadcast(pickle.dumps(model))

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        language_model, table = loaded(shipped.value)
        return [language_model.predict(table.values(text).sum(axis=0, dtype=np.float64)) for text in texts]

    return per_document(documents, predict, "lang_pred string, score double", id_col, text_col)

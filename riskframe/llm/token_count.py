"""Count byte-level BPE tokens by merging many words at once in numpy.

The distinct words of a batch lie end to end in one array of symbols.  Each
round finds the lowest-ranked pair of every word, merges all its occurrences
in that word, and so takes every word one merge further; the symbols left at
the end are its tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from riskframe.llm.batches import per_document

#: How byte-level BPE splits text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Rank of a pair that no merge joins.
NO_MERGE = np.iinfo(np.int64).max
#: Words whose counts a Python worker keeps; it starts anew beyond them.
KEPT_WORDS = 200_000
#: Marks a piece that can't be counted apart from the white space around it.
NOT_ALONE = -(1 << 60)


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeTable:
    """The merges of a byte-level BPE vocabulary file as sorted arrays, and counts of words already seen."""

    def __init__(self, specification: str) -> None:
        content = json.loads(specification)
        vocabulary = content["model"]["vocab"]
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in content["model"]["merges"]]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[left] * self.size + vocabulary[right] for left, right in merges], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[left + right] for left, right in merges], np.int64)
        self.first = np.array([vocabulary[symbol] for symbol in byte_symbols()], np.int64)
        specials = [token["content"] for token in content["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def ranks(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol; a word's last symbol begins none."""
        pairs = symbols * self.size
        pairs[:-1] += symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where((self.keys[at] == pairs) & ~last, self.order[at], NO_MERGE)

    def merge_all(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty word."""
        lengths = np.array([len(word) for word in words])
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        counts = np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        while len(active):
            starts = np.cumsum(lengths) - lengths
            last = np.zeros(len(symbols), bool)
            last[starts + lengths - 1] = True
            ranks = self.ranks(symbols, last)
            lowest = np.minimum.reduceat(ranks, starts)
            hit = (ranks == np.repeat(lowest, lengths)) & (ranks != NO_MERGE)
            hit = every_other(hit)
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[ranks[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            lengths = np.add.reduceat(kept.astype(np.int64), starts)
            counts[active] = lengths
            going = lowest != NO_MERGE
            symbols = symbols[kept & np.repeat(going, np.diff(np.append(starts, len(kept))))]
            active, lengths = active[going], lengths[going]
        return counts

    def learn(self, pieces: set[str]) -> None:
        """Add the token counts of new space-led pieces."""
        split = {piece: WORDS.findall(" " + piece) for piece in pieces if piece and piece == piece.strip()}
        self.count_words({word for words in split.values() for word in words})
        for piece in pieces:
            self.pieces[piece] = sum(map(self.words.__getitem__, split[piece])) if piece in split else NOT_ALONE

    def count_words(self, words: set[str]) -> None:
        if new := [word for word in words if word not in self.words]:
            self.words.update(zip(new, self.merge_all([word.encode() for word in new]).tolist(), strict=True))

    def count_apart(self, text: str) -> int:
        """Tokens of a text without special tokens, split as a whole."""
        words = WORDS.findall(text)
        self.count_words(set(words))
        return sum(map(self.words.__getitem__, words))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's own string counts as one."""
        if len(self.words) + len(self.pieces) > KEPT_WORDS:
            self.words, self.pieces = {}, {}
        parts = [self.specials.split(text) for text in texts]
        split = [[part.split(" ") for part in found] for found in parts]
        self.learn({piece for found in split for pieces in found for piece in pieces[1:] if piece not in self.pieces})
        firsts = {pieces[0] for found in split for pieces in found}
        words = {first: WORDS.findall(first) for first in firsts}
        self.count_words({word for found in words.values() for word in found})
        totals = []
        for found, pieces_of in zip(parts, split, strict=True):
            total = len(found) - 1
            for part, pieces in zip(found, pieces_of, strict=True):
                known = self.pieces.__getitem__
                rest = sum(map(known, pieces[1:])) if pieces[0] == pieces[0].rstrip() else NOT_ALONE
                total += self.count_apart(part) if rest < 0 else rest + sum(map(self.words.__getitem__, words[pieces[0]]))
            totals.append(total)
        return totals


def every_other(hit: np.ndarray) -> np.ndarray:
    """Of adjoining hits keep the first, third and so on: pairs that overlap merge from the left."""
    at = np.arange(len(hit))
    begins = hit & ~np.append(False, hit[:-1])
    run = np.maximum.accumulate(np.where(begins, at, 0))
    return hit & ((at - run) % 2 == 0)


@lru_cache(maxsize=2)
def merge_table(specification: str) -> MergeTable:
    """The table of a vocabulary, built once in each Python worker."""
    return MergeTable(specification)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, max_tokens: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `doc_id, n_bytes, n_tokens, over_limit` for each document.

    `tokenizer_file` is a byte-level BPE file of the tokenizers library; the
    counts are those of its `encode` without added special tokens.  A null text
    counts as empty and has no tokens; repeated rows are counted each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = file.read()

    def count(texts: list[str]) -> list[tuple[int, int, bool]]:
        counts = merge_table(specification).count(texts)
        return [(len(text.encode()), n, n > max_tokens) for text, n in zip(texts, counts, strict=True)]

    return per_document(documents, count, "n_bytes long, n_tokens long, over_limit boolean", id_col, text_col)

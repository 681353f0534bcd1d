"""Encode and decode BPE with an automaton compiled from the merges.

The automaton reads tokens and accepts exactly the sequences that BPE makes.
It begins with the base symbols, each free to follow any other.  A merge of u
and v adds the arc uv wherever u and then v could be read, and takes away the
arc v after u; what follows uv is what followed v at that time.  There is one
state for each token, so the finished table has as many cells as there are
pairs of tokens; a cell is worked out from the merges when a text first needs
it, and kept.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import per_document
from riskframe.llm.token_count import byte_symbols

#: How the vocabulary splits lower-cased text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters that str.split() takes for white space and the vocabulary doesn't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: Pieces, words and table cells that a Python worker keeps; it starts anew beyond them.
KEPT = 200_000
KEPT_CELLS = 1_000_000
#: The state in which a word begins; every token can follow it.
NOTHING = -1


class TokenAutomaton:
    """The deterministic automaton of a BPE vocabulary file with word-end symbols."""

    def __init__(self, specification: str) -> None:
        content = json.loads(specification)
        model = content["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        merges = [merge if isinstance(merge, list) else merge.split(" ") for merge in model["merges"]]
        self.rank = {(self.ids[left], self.ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.made = {
            self.ids[left.removesuffix(self.end) + right]: (rank, self.ids[left], self.ids[right])
            for rank, (left, right) in enumerate(merges)
        }
        self.longest = max(map(len, self.ids))
        self.bytes = byte_symbols()
        self.special_ids = {token["content"]: token["id"] for token in content["added_tokens"]}
        specials = "|".join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))
        self.specials = regex.compile(f"({specials})" if specials else r"((?!))")
        self.labels = {token: label for label, token in (self.ids | self.special_ids).items()}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def has_arc(self, left: int, right: int) -> bool:
        """Whether the finished automaton can read `right` after `left`."""
        if left == NOTHING:
            return True
        known = self.arcs.get((left, right))
        if known is None:
            known = self.arcs[left, right] = self.replay(left, right)
        return known

    def replay(self, left: int, right: int) -> bool:
        """Follow the gadgets that made this arc back to the base symbols; one that took it away in time forbids it."""
        before = len(self.rank)
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made and (not right_made or left_made[0] > right_made[0]):
                # The state after a merged token began as a copy of the state after its second part.
                before, _, left = left_made
            elif right_made:
                # A merged token's arc was added where its first part could be read; equal merges go left first.
                before, right = right_made[0] + 1, right_made[1]
            else:
                return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids along the one path that spells the word.

        Every beginning of a word has one path as well, so a place that led
        nowhere, reached by its own path, needs no second visit.
        """
        symbols = "".join(map(self.bytes.__getitem__, word.encode()))
        size = len(symbols)
        path, begins, shut = [NOTHING], [0], bytearray(size + 1)
        at, end = 0, size
        while at < size:
            end = min(end, at + self.longest)
            while end > at:
                if not shut[end]:
                    token = self.ids.get(symbols[at:end] if end < size else symbols[at:] + self.end)
                    if token is not None and self.has_arc(path[-1], token):
                        break
                end -= 1
            if end > at:
                path.append(token)
                begins.append(at)
                at, end = end, size
            else:
                shut[at] = 1
                path.pop()
                at, end = begins.pop(), at - 1
        return tuple(path[1:])

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        found: list[int] = []
        for word in WORDS.findall(piece):
            if word not in self.words:
                self.words[word] = self.encode_word(word)
            found += self.words[word]
        return tuple(found)

    def encode(self, text: str) -> array[int]:
        """Ids of a text; a special token's own string gives that token."""
        if len(self.words) + len(self.pieces) > KEPT:
            self.words, self.pieces = {}, {}
        if len(self.arcs) > KEPT_CELLS:
            self.arcs = {}
        ids = array("I")
        for part in self.specials.split(text):
            if part in self.special_ids:
                ids.append(self.special_ids[part])
                continue
            # Lower-cased letter by letter: a sigma that ends a word stays an ordinary one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            pieces = [part] if SEPARATORS.search(part) else part.split()
            for piece in set(pieces):
                if piece not in self.pieces:
                    self.pieces[piece] = self.encode_piece(piece)
            ids.extend(chain.from_iterable(map(self.pieces.__getitem__, pieces)))
        return ids

    def decode(self, ids: array[int]) -> str:
        """The labels of the arcs that the ids take, one space between them."""
        return " ".join(map(self.labels.__getitem__, ids))


@lru_cache(maxsize=2)
def token_automaton(specification: str) -> TokenAutomaton:
    """The automaton of a vocabulary, built once in each Python worker."""
    return TokenAutomaton(specification)


def read_specification(tokenizer_file: str) -> str:
    """The text of a vocabulary file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `doc_id, token_ids` of each document, equal to the tokenizers library's without added special tokens.

    A null or empty text has no tokens; repeated rows are encoded each.
    """
    specification = read_specification(tokenizer_file)

    def encode(texts: list[str]) -> list[tuple[array[int]]]:
        automaton = token_automaton(specification)
        return [(automaton.encode(text),) for text in texts]

    return per_document(documents, encode, "token_ids array<int>", id_col, text_col)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id, text` from `doc_id, token_ids`; null ids give an empty text."""
    labels = F.pandas_udf(_Decoder(read_specification(tokenizer_file)), "string")
    return encoded.select("doc_id", labels("token_ids").alias("text"))


class _Decoder:
    """Decodes a pandas series of id arrays."""

    def __init__(self, specification: str) -> None:
        self.specification = specification

    def __call__(self, ids):
        automaton = token_automaton(self.specification)
        return ids.map(lambda row: "" if row is None else automaton.decode(row))


def round_trip(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode each document: `doc_id, n_tokens` and SHA-256 digests of the ids and of the decoded text.

    The ids are hashed as little-endian unsigned 32-bit integers, the text as
    UTF-8.  Null texts count as empty.
    """
    specification = read_specification(tokenizer_file)

    def digest(texts: list[str]) -> list[tuple[int, str, str]]:
        automaton = token_automaton(specification)
        rows = []
        for text in texts:
            ids = automaton.encode(text)
            decoded = automaton.decode(ids).encode()
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return rows

    return per_document(documents, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)

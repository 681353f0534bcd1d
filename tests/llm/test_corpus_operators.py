"""Operators that compare documents with each other, against brute force on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from riskframe.llm import jaccard_join, repeats


def covered(texts, length):
    """What repeated strings cover, found by counting every one."""
    counts = Counter(text[at : at + length] for text in texts.values() for at in range(len(text) - length + 1))
    for doc_id, text in texts.items():
        marked = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if counts[text[at : at + length]] > 1:
                marked[at : at + length] = b"\1" * length
        kept = bytes(byte for byte, mark in zip(text, marked, strict=True) if not mark)
        runs = sum(mark and not before for before, mark in zip(b"\0" + marked, marked, strict=False))
        yield doc_id, (len(text), sum(marked), runs, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("many", [2000, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(repeats, "MANY_PASSAGES", many)
    monkeypatch.setattr(repeats, "GRAM", 16)
    choose = random.Random(4)
    parts = ["ab", "abc", "x", "yé", "a" * 50, "ab" * 40, "hello world ", "the quick brown fox"]
    rows = [(at, "".join(choose.choices(parts, k=choose.randint(0, 40)))) for at in range(150)]
    rows += [(200, None), (201, ""), (202, "a" * 999), (203, "xyz" * 100)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=50).collect()
    wanted = dict(covered({doc_id: (text or "").encode() for doc_id, text in rows}, 50))
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) for row in found} == wanted


@pytest.mark.parametrize("comparison", [0.5, 50.0])
def test_clusters_equal_brute_force(spark, monkeypatch, comparison):
    # Costly comparisons make prefixes longer, so that more n-grams must be shared.
    monkeypatch.setattr(jaccard_join, "COMPARISON", comparison)
    monkeypatch.setattr(jaccard_join, "FREQUENT", 4)
    monkeypatch.setattr(jaccard_join, "one_partner", lambda entries, percent: entries.selectExpr("key a", "key b").limit(0))
    choose = random.Random(5)
    rows = []
    for _ in range(12):
        words = choose.choices("a b c d e f g h".split(), k=choose.randint(1, 60))
        for _ in range(8):
            words = list(words)
            words[choose.randrange(len(words))] = choose.choice("xyz")
            rows.append((len(rows), " ".join(words)))
    rows += [(500, None), (501, " \n"), (502, rows[3][1].upper())]
    found = jaccard_join.cluster_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=70)
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    part = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {doc_id: low if at == high else at for doc_id, at in part.items()}
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found.collect()} == {d: (len(sets[d]), part[d]) for d in sets}


def test_large_group_of_edited_copies(spark):
    choose = random.Random(9)
    template = [f"w{at}" for at in range(80)]
    rows = []
    for at in range(150):
        words = list(template)
        for _ in range(choose.randint(1, 6)):
            words[choose.randrange(80)] = choose.choice(["x", "y", f"own{at}"])
        rows.append((at, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [{tuple(text.split()[at : at + 4]) for at in range(77)} for _, text in rows]
    part = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = [low if at == high else at for at in part]
    assert 2 < len(set(part)) < 140
    found = jaccard_join.cluster_documents(documents, words=4, percent=80).collect()
    assert [row.component_id for row in sorted(found)] == part


def test_near_duplicates_with_repeated_ids(spark):
    first, second, third = (" ".join(f"{letter}{at}" for at in range(60)) for letter in "abc")
    rows = [
        (1, first), (2, first + " more"), (2, second), (3, third), (3, third), (3, third), (4, third),
        (5, None), (5, None), (6, None), (None, "alone in the table"),
    ]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    wanted = [(1, first), (2, second), (3, third), (5, None), (6, None), (None, "alone in the table")]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, wanted))


def test_near_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, key string")
    assert jaccard_join.drop_near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0

import collections
import random

import pytest
from pyspark.sql import functions as F

from pegwatch.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter parts two words."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def plain_variants(counts):
    rows = {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        form = min(others, key=lambda o: (-counts[o], o), default=None)
        rows[w] = (form if form and counts[form] >= 2 * n else None, n, len(others))
    found = []
    for w, (form, n, n_near) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        found.append((w, form, root, n, n_near, counts[form] if form else None))
    return sorted(found)


@pytest.mark.parametrize("indexed", [7, 50_000])
def test_variants_equal_comparing_all_words(spark, indexed, monkeypatch):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    monkeypatch.setattr(spelling, "SEARCHED", 50)
    rng = random.Random(indexed)
    counts = collections.Counter({"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "baaaa": 7, "aaaab": 7, "xxyyxx": 4, "xxyxx": 9, "w" * 3000: 3, "w" * 3001: 8})
    while len(counts) < 260:
        word = "".join(rng.choices("abcé", k=rng.randrange(5, 9)))
        counts[word] = rng.randrange(3, 40)
        at = rng.randrange(len(word))
        changed = word[:at] + rng.choice(["", "ß", word[at] * 2]) + word[at + 1 :]
        if len(changed) > 4:
            counts[changed] = rng.randrange(3, 90)
    rows = [(w, n) for w, n in counts.items()] + [("rareword", 2), ("four", 50), (None, 9), ("", 5)]
    frame = spark.createDataFrame(rows, "word string, times int").select("word", F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    out = sorted(tuple(r) for r in spelling.group_variants(frame).collect())
    expected = plain_variants(counts)
    assert out == expected
    assert sum(r[1] is not None for r in expected) > 50 and any(r[1] != r[2] for r in expected if r[1])


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "The ÉTÉ's end2end"), (None, None), (2, ""), (3, "12 中"), (3, "a×b")]
    out = spelling.word_occurrences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.word) for r in out] == [(1, "the"), (1, "ÉtÉ"), (1, "s"), (1, "end"), (1, "end"), (3, "a×b")]


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling.group_variants(empty).count() == 0
    alone = spark.createDataFrame([("alone",)] * 3, "word string")
    assert [tuple(r) for r in spelling.group_variants(alone).collect()] == [("alone", None, "alone", 3, 0, None)]

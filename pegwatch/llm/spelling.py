"""Group spelling variants: words of a corpus that differ by one letter.

An error falls in one half of a word, so the other half stands unchanged. Words are
dealt by the letters that such halves must share, once by their last and once by
their first ones, and each share of the vocabulary gets an index of its suffixes:
all words in one text with delimiters, sorted suffixes, and the letter before each.
A pattern's rows form an interval, which one more letter to the left narrows. The
search matches the unchanged half, then goes on over the other half and allows one
error. For words dealt by their first letters the index holds reversed words, so the
same search runs from left to right.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.session import ensure_checkpoint_dir

LEAST_LETTERS = 5
LEAST_COUNT = 3
SHARED = LEAST_LETTERS // 2  # letters that the shorter half has at least
INDEXED = 50_000  # words in one index, about
SEARCHED = 5_000  # words looked up at once
WORD = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each run of Latin letters of each text, with ``key`` and as ``word``; only A-Z become lower case."""
    words = F.regexp_extract_all(F.translate(F.col(text), _UPPER, _LOWER), F.lit(WORD), 0)
    return documents.select(F.col(key).alias(key), F.explode(words).alias("word"))


class SuffixIndex:
    """Sorted suffixes of a list of distinct words, with steps that prepend a letter to a pattern."""

    def __init__(self, words: list[str]):
        points = np.frombuffer(("\1" + "\1".join(words) + "\1\0").encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(points, return_inverse=True)  # 0 ends the text, 1 parts the words
        self.size = len(text)
        order, rank, width = np.argsort(text, kind="stable"), text.astype(np.int64), 1
        while True:
            after = np.zeros(self.size, np.int64)
            after[: self.size - width] = rank[width:] + 1
            both = rank * (self.size + 1) + after
            order = np.argsort(both, kind="stable")
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(np.append(0, np.diff(both[order]) != 0))
            width *= 2
            if rank[order[-1]] == self.size - 1:
                break
        # Sorted places of each letter before a suffix: a look-up there is the place of the longer pattern.
        self.before = np.sort(text[order - 1] * self.size + np.arange(self.size))
        self.word = (np.cumsum(text == 1) - 1)[order]

    def step(self, letter: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
        """Bounds of the interval of ``letter`` + pattern, from bounds of the pattern's interval."""
        return np.searchsorted(self.before, letter * self.size + rows)

    def coded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The letters of all words in a row, and where each word ends; a letter that the index lacks matches nothing."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        place = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[place] == points, place, len(self.letters)), np.cumsum([len(w) for w in words])


def _within_one_error(index: SuffixIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word searched for, indexed word) with the same last ``exact`` letters and one error before them."""
    letters, ends = index.coded(words)
    sizes = np.diff(ends, prepend=0)
    word, left = np.arange(len(words)), sizes.copy()
    low, high = (np.full(len(words), index.step(1, np.int64(bound))) for bound in (0, index.size))

    def extended(state: tuple, letter: np.ndarray | int, used: int) -> tuple:
        word, left, low, high = state
        low, high = index.step(letter, low), index.step(letter, high)
        found = low < high
        return word[found], left[found] - used, low[found], high[found]

    def own_letter(state: tuple) -> tuple:
        return extended(state, letters[ends[state[0]] - sizes[state[0]] + state[1] - 1], 1)

    def split(state: tuple, condition: np.ndarray) -> tuple[tuple, tuple]:
        return tuple(c[condition] for c in state), tuple(c[~condition] for c in state)

    none = (np.zeros(0, np.int64),) * 4
    state, ready = (word, left, low, high), [none]
    while len(state[0]):
        done, state = split(state, sizes[state[0]] - state[1] == exact[state[0]])
        ready.append(done)
        state = own_letter(state)
    state = tuple(map(np.concatenate, zip(*ready)))

    wrong = [none]  # patterns with their one error, by what is left of the word
    while len(state[0]):
        more, _ = split(state, state[1] > 0)
        wrong.append((more[0], more[1] - 1, more[2], more[3]))  # the indexed word lacks this letter
        own = np.where(state[1] > 0, letters[np.maximum(ends[state[0]] - sizes[state[0]] + state[1] - 1, 0)], -1)
        for letter in range(2, len(index.letters)):
            longer = extended((np.arange(len(own)), state[1], state[2], state[3]), letter, 0)
            at = longer[0]
            wrong.append((state[0][at], *longer[1:]))  # it has one more letter
            other = (own[at] >= 0) & (own[at] != letter)  # it has another letter here
            wrong.append((state[0][at[other]], longer[1][other] - 1, longer[2][other], longer[3][other]))
        state = own_letter(more)
    state, found = tuple(map(np.concatenate, zip(*wrong))), [none]
    while len(state[0]):
        done, state = split(state, state[1] == 0)
        found.append(extended(done, 1, 0))
        state = own_letter(state)
    word, _, row, _ = map(np.concatenate, zip(*found))
    pairs = np.unique(np.stack([word, index.word[row]]), axis=1)  # an error in a run of one letter is found at each
    return pairs[0], pairs[1]


def _search(table: pa.Table) -> pa.Table:
    """For each word searched for: how many indexed words are near, and the most frequent of them."""
    table = table.sort_by([("word", "ascending")])
    words, counts = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
    searched, reverse = table["searched"].to_numpy(), table["reverse"].to_numpy()
    rows = {"word": [], "n_near": [], "form": [], "form_n": []}
    for backwards in (False, True):
        targets = np.flatnonzero(~searched & (reverse == backwards))
        queries = np.flatnonzero(searched & (reverse == backwards))
        if not len(targets) or not len(queries):
            continue
        index = SuffixIndex([w[::-1] if backwards else w for w in words[targets].tolist()])
        for first in range(0, len(queries), SEARCHED):
            own = queries[first : first + SEARCHED]
            texts = words[own].tolist()
            halves = np.array([len(w) // 2 if backwards else len(w) - len(w) // 2 for w in texts])
            word, near = _within_one_error(index, [w[::-1] for w in texts] if backwards else texts, halves)
            if backwards:  # pairs that share the other half too were found from that end
                new = [not words[t].endswith(words[q][len(words[q]) // 2 :]) for q, t in zip(own[word].tolist(), targets[near].tolist())]
                word, near = word[np.array(new, bool)], near[np.array(new, bool)]
            near = targets[near]
            best = np.lexsort((near, -counts[near], word))  # words are sorted, so the first of equals is the smallest
            edges = np.flatnonzero(np.diff(word[best], prepend=-1))
            rows["word"].append(words[own[word[best[edges]]]])
            rows["n_near"].append(np.diff(np.append(edges, len(best))))
            rows["form"].append(words[near[best[edges]]])
            rows["form_n"].append(counts[near[best[edges]]])
    kinds = {"word": pa.string(), "n_near": pa.int64(), "form": pa.string(), "form_n": pa.int64()}
    return pa.table({c: pa.array(np.concatenate(parts) if parts else [], kinds[c]) for c, parts in rows.items()})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """How many words are one letter away from each ``word``, and the one of largest ``n`` (then the smallest).

    A letter is inserted, deleted or replaced. Takes distinct words of at least :data:`LEAST_LETTERS` letters; words
    without a near one have no row. A share of the vocabulary that is too large for one index is split, and each word
    is looked up in every part.
    """
    placed = vocabulary.withColumn("reverse", F.explode(F.array(F.lit(False), F.lit(True))))
    shared = F.when(F.col("reverse"), F.substring("word", 1, SHARED)).otherwise(F.substring("word", -SHARED, SHARED))
    placed = placed.withColumn("shared", shared)
    sizes = placed.groupBy("reverse", "shared").agg(F.ceil(F.count("*") / INDEXED).cast("int").alias("parts"))
    tasks = F.lit(vocabulary.count() // INDEXED + 1)
    roles = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.array(
        F.struct(F.lit(False).alias("searched"), F.col("part").alias("i"), k.alias("j")),
        F.struct(F.lit(True).alias("searched"), k.alias("i"), F.col("part").alias("j")),
    )))
    dealt = placed.join(sizes, ["reverse", "shared"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    dealt = dealt.withColumn("role", F.explode(roles)).select("reverse", "shared", "parts", "word", "n", "role.*")
    alone = F.xxhash64("reverse", "shared", "i", "j")
    dealt = dealt.withColumn("task", F.when(F.col("parts") > 1, alone).otherwise(F.pmod(F.xxhash64("shared"), tasks)))
    found = dealt.select("task", "word", "n", "searched", "reverse").groupBy("task").applyInArrow(_search, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def group_variants(occurrences: DataFrame, word: str = "word") -> DataFrame:
    """Variants among the words of a corpus: one row per word of 5 letters or more that occurs at least 3 times.

    ``n`` counts its occurrences and ``n_near`` the words one letter away. ``form`` is the most frequent of those (then
    the smallest), ``form_n`` its count, if it is at least twice as frequent, else both are NULL. ``root`` is where
    following forms ends, the word itself if it has none. NULL words do not count.
    """
    ensure_checkpoint_dir(occurrences.sparkSession)
    long = occurrences.select(F.col(word).alias("word")).where(F.length("word") >= LEAST_LETTERS)
    vocabulary = long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT).checkpoint()
    named = vocabulary.join(near_words(vocabulary), "word", "left")
    usual = F.col("form_n") >= 2 * F.col("n")
    named = named.select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    ).checkpoint()
    # Each step doubles how far a word has followed its forms. Counts at least double from form to form, so few are needed.
    steps = named.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return named.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Tell the language of texts: first the family, then the language within it.

Both steps vote among linear support vector machines, one for each pair, over
hashed letter trigrams. Families hold closely related languages, which thus
get machines trained on nothing but their differences.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pegwatch.llm.arrays import bound_batches, code_points, packed, text_blocks, unpacked
from pegwatch.llm.pretokens import LETTER, point_classes

SAMPLE_PER_LANGUAGE = 250  # labelled texts that a model is trained on, the first by a hash of their key
BUCKETS = 4096  # of trigrams
NO_LANGUAGE = "und"

# Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "sr", "hr", "bs", "sl", "mk", "pl", "cs", "sk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk"),
    "semitic": ("ar", "he", "mt", "am"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "gu", "pa"),
}


class Machines(NamedTuple):
    """One-versus-one machines: names, the pairs they part, and their weights (one column each, the last row added)."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray


class LanguageModel(NamedTuple):
    """Machines between families, and within each family those between its languages."""

    families: Machines
    languages: list[Machines]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower case of every letter's code point, and 0 for all that is no letter."""
    folded = np.zeros(0x110000, np.uint32)
    for point in np.flatnonzero(point_classes() == LETTER).tolist():
        lower = chr(point).lower()
        folded[point] = ord(lower) if len(lower) == 1 else point
    return folded


def _features(texts: pa.Array):
    """Blocks of rows, each the root of its trigram shares (a row of zeros if the text has no letter)."""
    for block in text_blocks(texts):
        points, _, documents = code_points(block)
        letters = np.concatenate([_letters()[points], [0, 0]]).astype(np.uint32)
        a, b, c = letters[:-2], letters[1:-1].copy(), letters[2:].copy()
        last = documents[1:][np.diff(documents) > 0] - 1
        b[last] = c[last] = c[last[last > 0] - 1] = 0  # nothing follows a text's last letter
        grams = ((a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) + c * np.uint32(0xC2B2AE35)) >> np.uint32(20)).astype(np.int64)
        grams[(a | b | c) == 0] = BUCKETS  # nothing but other signs
        sizes = np.diff(documents)
        for first in range(0, len(sizes), 256):
            last = min(first + 256, len(sizes))
            own = grams[documents[first] : documents[last]] + np.repeat(np.arange(last - first) * (BUCKETS + 1), sizes[first:last])
            counts = np.bincount(own, minlength=(last - first) * (BUCKETS + 1)).reshape(-1, BUCKETS + 1)[:, :BUCKETS]
            lettered = np.add.reduceat(np.append(letters[: documents[last]] > 0, False), documents[first:last]) > 0
            lettered &= sizes[first:last] > 0
            yield np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1), dtype=np.float64).astype(np.float32) * lettered[:, None]


def _machine(rows: np.ndarray, sides: np.ndarray, rounds: int = 15, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), by dual coordinate descent."""
    weights, duals = np.zeros(rows.shape[1] + 1, np.float32), np.zeros(len(rows))
    norms = np.einsum("ij,ij->i", rows, rows) + 1 + 0.5 / cost
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = sides[i] * float(rows[i] @ weights[:-1] + weights[-1]) - 1 + duals[i] * 0.5 / cost
            new = max(duals[i] - slope / norms[i], 0.0)
            if new != duals[i]:
                step = np.float32((new - duals[i]) * sides[i])
                weights[:-1] += step * rows[i]
                weights[-1] += step
                duals[i] = new
    return weights


def _machines(rows: np.ndarray, labels: np.ndarray) -> Machines:
    names = sorted(set(labels.tolist()))
    pairs = list(combinations(range(len(names)), 2))
    weights = np.zeros((BUCKETS + 1, len(pairs)), np.float32)
    for k, (i, j) in enumerate(pairs):
        used = (labels == names[i]) | (labels == names[j])
        weights[:, k] = _machine(rows[used], np.where(labels[used] == names[i], 1.0, -1.0))
    return Machines(names, pairs, weights)


def _vote(machines: Machines, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most pairs (then the widest margins), and how sure its closest win is, from 0 to 1."""
    votes, sure = np.zeros((len(rows), len(machines.names))), np.ones((len(rows), len(machines.names)))
    margins = rows @ machines.weights[:-1] + machines.weights[-1]
    for (i, j), margin in zip(machines.pairs, margins.T):
        chance = 1 / (1 + np.exp(-3 * np.clip(margin, -20, 20)))
        votes[:, i] += (margin > 0) + chance * 1e-3
        votes[:, j] += (margin <= 0) + (1 - chance) * 1e-3
        sure[:, i], sure[:, j] = np.minimum(sure[:, i], chance), np.minimum(sure[:, j], 1 - chance)
    best = votes.argmax(1)
    return best, sure[np.arange(len(rows)), best]


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Train on at most :data:`SAMPLE_PER_LANGUAGE` texts of each language; rows without a text or language do not count."""
    bound_batches(labelled.sparkSession)
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    usable = usable.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).withColumn("row", F.xxhash64("key", "text"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key"), "key", "row"))
    chosen = [r[0] for r in usable.select("language", "key", "row").withColumn("rank", rank).where(F.col("rank") <= SAMPLE_PER_LANGUAGE).select("row").collect()]

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        parts = [packed(rows.astype(np.float16).ravel(), np.arange(len(rows) + 1) * BUCKETS) for rows in _features(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    # One key may stand for many rows, and one row may be repeated.
    sample = usable.where(F.col("row").isin(chosen)).dropDuplicates(["row", "language"]).select("key", "row", "language", features("text").alias("features"))
    rows = sample.orderBy("key", "row", "language").toArrow()
    values = unpacked(rows["features"].combine_chunks(), np.float16)[0].reshape(-1, BUCKETS).astype(np.float32)
    labels = np.array(rows["language"].to_pylist(), object)
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    families = np.array([family_of.get(code, code) for code in labels.tolist()], object)
    between = _machines(values, families)
    return LanguageModel(between, [_machines(values[families == name], labels[families == name]) for name in between.names])


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1). Texts that are NULL or have no letter get ``und`` and 0."""

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for rows in _features(texts):
            family, sure = _vote(model.families, rows) if model.families.names else (np.zeros(len(rows), int), np.zeros(len(rows)))
            name = np.full(len(rows), NO_LANGUAGE, object)
            lettered = rows.any(1)
            for k, machines in enumerate(model.languages):
                if len(own := np.flatnonzero((family == k) & lettered)):
                    best, within = _vote(machines, rows[own])
                    name[own] = np.array(machines.names, object)[best]
                    sure[own] *= within
            names += name.tolist()
            scores += np.where(lettered, sure, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return predict(text)

"""Judge texts by how a public vocabulary splits them, next to plain rules on words and lines.

A tokenizer that was trained on ordinary text needs unusually many tokens for
garbled text, falls back to bytes for signs it does not know, and gives
repetitive text few different tokens. What is usual depends on the language, so
each language (or script) gets its own bands, from the quartiles of all its documents.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.arrays import bound_batches, text_blocks, window_hashes, word_bounds, word_hashes
from pegwatch.session import ensure_checkpoint_dir

LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words in repeated 3-word windows
BAND = 3.0  # accepted distance from the quartiles, in distances between them
CACHED_WORDS = 250_000
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class WordTokens(dict):
    """Token ids by word, encoded when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.model.encode(word.decode()), np.int32).tobytes()
        if len(word) <= 100:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _repeated(words: np.ndarray, document: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which words lie in a 3-word window that its document holds more than once."""
    hashes = window_hashes(words, 3)
    starts = np.flatnonzero(np.arange(len(hashes)) + 3 <= firsts[document[: len(hashes)] + 1])
    own = hashes[starts] ^ (document[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    twice = starts[order[np.append(same, False) | np.append(False, same)]] if len(order) else order
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[twice + offset] = True
    return covered


def measured(text: Column, path: str) -> Column:
    """Struct of :data:`FEATURES` (long) and :data:`MEASURES` (double; NULL without tokens) of each text.

    ``path`` names a SentencePiece model with byte fallback. NULL counts as the empty text.
    """
    kind = [(f, pa.int64()) for f in FEATURES] + [(m, pa.float64()) for m in MEASURES]

    @F.arrow_udf("struct<" + ",".join(f"{n}:{'bigint' if t == pa.int64() else 'double'}" for n, t in kind) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        tokens, rows = _word_tokens(path), []
        for block in text_blocks(texts):
            starts, ends, firsts = word_bounds(block)
            document = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            repeated = np.append(0, np.cumsum(_repeated(word_hashes(block, starts, ends), document, firsts)))
            points = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
            chars = np.append(0, np.cumsum(points[ends] - points[starts]))
            symbols = np.append(0, np.cumsum(_SYMBOLS[block.data]))
            raw = block.data.tobytes()
            for i in range(len(firsts) - 1):
                own = raw[block.starts[i] : block.starts[i + 1]]
                lines = [line for line in own.split(b"\n") if line.strip()]
                a, b = firsts[i], firsts[i + 1]
                ids = np.frombuffer(b"".join(map(tokens.__getitem__, own.split())), np.int32)
                usual = (None, None, None)
                if len(ids):
                    counts = np.bincount(ids)[ids]
                    entropy = float(np.log2(len(ids) / counts).mean()) / max(np.log2(len(ids)), 1.0)
                    usual = (float(chars[b] - chars[a]) / len(ids), float(tokens.is_byte[ids].mean()), entropy)
                plain = (b - a, chars[b] - chars[a], symbols[block.starts[i + 1]] - symbols[block.starts[i]], len(lines) - len(set(lines)), repeated[b] - repeated[a])
                rows.append((*map(int, plain), *usual))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(list(zip(*rows)) or [()] * len(kind), kind)], [n for n, _ in kind])

    return measure(text)


def judge_quality(documents: DataFrame, path: str, key: str = "doc_id", text: str = "text", group: str = "lang") -> DataFrame:
    """One row per document: ``key``, all features and measures, ``base_failed`` and ``kept``.

    A document fails outright with fewer than 50 words or over half of them in repeated windows. Others are kept if
    each measure lies within its group's band. Documents without a group form one of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(key).alias("key"), F.col(group).alias("group"), measured(F.col(text), path).alias("m"))
    rows = rows.select("key", "group", "m.*").checkpoint()  # a few numbers per document, so that texts are read once
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"_{m}") for m in MEASURES]
    bands = rows.where(~F.col("base_failed")).groupBy(F.col("group").alias("_group")).agg(*quartiles)

    def usual(measure: str) -> Column:
        low, high = F.col(f"_{measure}")[0], F.col(f"_{measure}")[1]
        reach = BAND * F.greatest(high - low, F.lit(0.01))
        return F.col(measure).between(low - reach, high + reach)

    within = usual(MEASURES[0]) & usual(MEASURES[1]) & usual(MEASURES[2])
    judged = rows.join(bands, F.col("group").eqNullSafe(F.col("_group")), "left")
    return judged.select(F.col("key").alias(key), *FEATURES, *MEASURES, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))

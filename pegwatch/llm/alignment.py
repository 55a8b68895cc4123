"""Align the tokens that two tokenizers cut a text into.

Both list the bytes at which their tokens end. Where the same entries of both lists,
at the present shift between them, are equal, tokens match one to one: such a stretch
is jumped over by comparing ever longer slices, then ever shorter ones. At an entry
that differs, the lists are walked side by side up to their next common end; this
closes an irregular group and gives the new shift.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.arrays import TextBlock, bound_batches, distinct_slices, joined, text_blocks
from pegwatch.llm.byte_bpe import PieceIds, piece_cuts
from pegwatch.operators.sizing import broadcast_if_small
from pegwatch.session import new_work_dir

BLOCK_BYTES = 1 << 18
CACHED_WORDS = 250_000  # words whose ids a worker remembers; a full cache starts anew
BROADCAST_PAIRS = 1_000_000  # id pairs sent to all executors at most; a longer list is shuffled
RESULT = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,pairs:array<bigint>,times:array<int>>"


class _Tokens:
    """Bytes of a vocabulary's tokens, and their lengths."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)


def _joined_ids(ids: list[bytes], places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed ids of the chosen slices in a row, and the first id of each slice (and the end)."""
    data, bounds = joined(pa.array(ids, pa.large_binary()), places)
    return data.view("<u4").astype(np.int64), bounds // 4


class ByteLevel(_Tokens):
    """A byte-level BPE vocabulary in a JSON file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        # Printable bytes stand for themselves in entries, the others for the code points from 256, in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(map(byte_of.__getitem__, entry)): i for entry, i in entries.items() if all(c in byte_of for c in entry)}
        tokens = [b""] * (max(entries.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        super().__init__(tokens)
        self.pieces = PieceIds({token: i for token, i in ranks.items() if not token.startswith(b"<|")})

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the bounds of each text."""
        cuts, _, firsts = piece_cuts(block)
        pieces, places = distinct_slices(block.data, cuts)
        ids, bounds = _joined_ids([self.pieces[p] for p in pieces], places)
        return ids, bounds[firsts]


class Pieces(_Tokens):
    """A sentencepiece model. Its ids are of texts with a space before them."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        special = [self.model.is_control(i) or self.model.is_unknown(i) for i in range(len(names))]
        byte = [self.model.is_byte(i) for i in range(len(names))]
        super().__init__([b"" if s else bytes([int(n[3:5], 16)]) if b else n.replace("▁", " ").encode() for n, s, b in zip(names, special, byte)])
        # If no piece goes on after a word's last letter, words with the spaces before them are encoded one by one.
        self.by_word = not any(re.search(rb"[^ ] ", t) for t in self.bytes.to_pylist())
        self.words: dict[bytes, bytes] = {}

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each of which starts with a space, in a row, and the bounds of each text."""
        firsts = block.starts[:-1][np.diff(block.starts) > 0]
        starts = firsts
        if self.by_word:
            letter = block.data != 0x20
            begins = ~letter
            begins[1:] &= letter[:-1]
            begins[firsts] = True
            starts = np.flatnonzero(begins)
            letters = np.append(0, np.cumsum(letter))
            blank = letters[np.append(starts[1:], len(letter))] == letters[starts]
            starts = starts[~blank | np.isin(starts, firsts)]  # spaces at the end belong to the last word
        words, places = distinct_slices(block.data, np.append(starts, len(block.data)))
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        found = self.words
        new = [w for w in words if w not in found]
        # The model itself puts a space before what it encodes.
        ids = {w: np.array(i, "<u4").tobytes() for w, i in zip(new, self.model.encode([w[1:].decode() for w in new], num_threads=1))}
        found.update((w, i) for w, i in ids.items() if len(w) <= 100)
        ids, bounds = _joined_ids([found[w] if w in found else ids[w] for w in words], places)
        return ids, bounds[np.searchsorted(starts, block.starts)]


@lru_cache(maxsize=2)
def _tokenizers(a_path: str, b_path: str) -> tuple[ByteLevel, Pieces, pa.Array]:
    """Both vocabularies, and all ids as text: those of A, then those of B, with each of four signs after them."""
    a, b = ByteLevel(a_path), Pieces(b_path)
    return a, b, pa.array([f"{i}{sign}".encode() for own in (a, b) for i in range(len(own.bytes)) for sign in (",", "|", ";", "")], pa.large_binary())


def _within(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All places from each start up to its stop, in a row."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def aligned_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between tokens whose bytes overlap, and for each whether it closes a group.

    Takes two ascending arrays of token ends with the same last entry. Links are pairs (place in a, place in b).
    """
    ends = [np.asarray(own, np.int64) for own in (a, b)]
    size, i, j = len(ends[0]), 0, 0
    a, b = ends[0].tolist() + [-1], ends[1].tolist() + [-2]  # the lists differ where they end
    runs, groups = [], []
    while True:
        if a[i] == b[j]:
            start, width = i, 2
            i, j = i + 1, j + 1
            while a[i : i + width] == b[j : j + width]:
                i, j, width = i + width, j + width, width * 2
            while width > 1:
                width //= 2
                if a[i : i + width] == b[j : j + width]:
                    i, j = i + width, j + width
            runs.append((start, i, j - i))
        if i == size:
            break
        first, other, x, y = i, j, a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
        groups.append((first, i, other, j))
    starts, stops, shifts = np.array(runs, np.int64).reshape(-1, 3).T
    one = _within(starts, stops)
    regular = np.stack([one, one + np.repeat(shifts, stops - starts)], axis=1)
    # In an irregular group, every end of either side closes one link: that of the two tokens which reach it.
    edges = np.array(groups, np.int64).reshape(-1, 4).T
    places = [_within(*edges[:2]), _within(*edges[2:])]
    own = [side[at] for side, at in zip(ends, places)]
    every = np.union1d(*own)
    reached = [np.searchsorted(side, every) for side in own]
    pairs = np.concatenate([regular, np.stack([at[r] for at, r in zip(places, reached)], axis=1)])
    return pairs, np.append(np.ones(len(one), bool), own[0][reached[0]] == own[1][reached[1]])


def _listed(tokenizers: tuple, ids: tuple, bounds: tuple, closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2``, and the bounds of each document in it."""
    sizes = [np.diff(np.append(-1, closing[:, side])) for side in (0, 1)]  # tokens of each group, in order
    group = [np.repeat(np.arange(len(closing)), s) for s in sizes]
    place = [np.arange(len(ids[0])) + (np.cumsum(sizes[1]) - sizes[1])[group[0]], np.arange(len(ids[1])) + np.cumsum(sizes[0])[group[1]]]
    signs = [np.zeros(len(i), np.int64) for i in ids]
    signs[0][closing[:, 0]] = 1
    signs[1][closing[:, 1]] = 2
    last = bounds[1][1:][bounds[1][1:] > bounds[1][:-1]] - 1
    signs[1][last] = 3
    codes = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    a, _, named = tokenizers
    for side in (0, 1):
        codes[place[side]] = (ids[side] + side * len(a.bytes)) * 4 + signs[side]
    text, cuts = joined(named, codes)
    return text, cuts[bounds[0] + bounds[1]]


def _align(block: TextBlock, tokenizers: tuple) -> pa.StructArray:
    a, b, _ = tokenizers
    full = np.diff(block.starts) > 0
    spaced = np.insert(block.data, block.starts[:-1][full], 0x20)
    block = TextBlock(spaced, block.starts + np.append(0, np.cumsum(full)))
    ids, bounds = zip(a.encode(block), b.encode(block))
    data, ends = joined(b.bytes, ids[1])
    if not np.array_equal(data, spaced):  # some text was changed: it has no tokens
        ends, starts = ends[bounds[1]], block.starts
        whole = np.array([np.array_equal(data[w:x], spaced[y:z]) for w, x, y, z in zip(ends, ends[1:], starts, starts[1:])])
        ids = tuple(own[np.repeat(whole, np.diff(edges))] for own, edges in zip(ids, bounds))
        bounds = tuple(np.append(0, np.cumsum(np.diff(edges) * whole)) for edges in bounds)
    pairs, closes = aligned_groups(*(np.cumsum(tokens.lengths[own]) for tokens, own in zip((a, b), ids)))
    closing = pairs[closes]
    closing = closing[np.argsort(closing[:, 0])]
    text, cuts = _listed(tokenizers, ids, bounds, closing)

    texts, width = np.arange(len(full) + 1), len(a.bytes) * len(b.bytes)
    document = np.searchsorted(bounds[0], pairs[:, 0], side="right") - 1
    key = np.sort(document * width + ids[0][pairs[:, 0]] * len(b.bytes) + ids[1][pairs[:, 1]])
    first = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.diff(np.append(first, len(key))).astype(np.int32)
    n_links = np.diff(np.searchsorted(key, texts * width))
    document, key = np.divmod(key[first], width)
    key = (key // len(b.bytes) << 32) | key % len(b.bytes)
    offsets = pa.array(np.searchsorted(document, texts).astype(np.int32))
    groups = pa.Array.from_buffers(pa.large_string(), len(full), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(text)])
    columns = {
        "n_a": np.diff(bounds[0]),
        "n_b": np.diff(bounds[1]),
        "n_groups": np.diff(np.searchsorted(closing[:, 0], bounds[0])),
        "n_links": n_links,
        "groups": groups.cast(pa.string()),
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(key)),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times)),
    }
    return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns.values()], list(columns))


def alignment(text: Column, a_path: str, b_path: str) -> Column:
    """How the tokens of a byte-level BPE vocabulary (A) and of a sentencepiece model (B) meet in each text.

    Struct of ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, the smallest groups with common ends, as
    ``a1,a2|b1;a3|b2,b3``; and ``pairs``, each linked pair of ids (that of A times 2**32, plus that of B) once, with
    how many ``times`` it is linked. Both encode the text with a space before it. Texts that are NULL or empty, or
    whose bytes one of them changes, have no tokens.
    """

    @F.arrow_udf(RESULT)
    def align(texts: pa.Array) -> pa.Array:
        tokenizers = _tokenizers(a_path, b_path)
        parts = [_align(block, tokenizers) for block in text_blocks(texts, BLOCK_BYTES)]
        return pa.concat_arrays(parts or [_align(TextBlock(np.zeros(0, np.uint8), np.zeros(1, np.int64)), tokenizers)])

    return align(text)


def align_documents(documents: DataFrame, a_path: str, b_path: str, text: str = "text") -> DataFrame:
    """Add the fields of :func:`alignment` to each row; columns of these names are replaced."""
    bound_batches(documents.sparkSession)
    fields = ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.drop(*fields).columns])
    return documents.select(row.alias("row"), alignment(F.col(text), a_path, b_path).alias("found")).select("row.*", "found.*")


def support_links(aligned: DataFrame) -> DataFrame:
    """Put ``n_best`` and ``count_sum`` in the place of ``pairs`` and ``times``.

    A pair's count is the number of rows that hold it. ``count_sum`` adds it up over a row's links, and ``n_best`` are
    those links whose count is the highest that any pair of their A id has. Rows are written to the shared folder, so
    that nothing is aligned twice.
    """
    spark = aligned.sparkSession
    folder = new_work_dir(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count")).checkpoint()
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("_row", F.col("link.pairs").alias("pair"), "link.times")
    supported = links.join(broadcast_if_small(counts, BROADCAST_PAIRS), "pair").groupBy("_row")
    sums = supported.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    found = rows.drop("pairs", "times", "n_best", "count_sum").join(sums, "_row", "left").drop("_row")
    return found.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")})

"""Token counts that follow edits without encoding a document again.

Each document keeps a segment tree over its pre-token pieces. A leaf stands for
some consecutive pieces and holds their length in code points and their number
of tokens; every inner node holds the sums of its two children. An edit
re-encodes only the leaves it touches, with as much context as can change how
the text splits, and renews the sums above them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.arrays import bound_batches, text_blocks
from pegwatch.llm.byte_bpe import Vocabulary, text_pieces, vocabulary
from pegwatch.llm.pretokens import piece_starts

LEAF_PIECES = 16
EDITS = "array<struct<start:int,stop:int,text:string>>"
_LOOKAHEAD = 8  # code points after a place that suffice to tell whether a piece starts there

# What is masked before training: addresses of people and machines, and card numbers.
PERSONAL_DATA = {
    "[ip]": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])",
    "[card]": r"(?<!\w)\d{13,19}(?!\w)",
    "[email]": r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+",
}


def _tree(chars: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Both sums for nodes 1 to 2p - 1, as rows of an array; leaf i is node p + i."""
    p = 1 << max(len(chars) - 1, 0).bit_length()
    nodes = np.zeros((2, 2 * p), np.uint32)
    nodes[0, p : p + len(chars)], nodes[1, p : p + len(tokens)] = chars, tokens
    _renew(nodes, 0, p - 1)
    return nodes


def _renew(nodes: np.ndarray, first: int, last: int) -> None:
    """Sum up again what stands above leaves ``first`` to ``last``."""
    p = nodes.shape[1] // 2
    low, high = (p + first) // 2, (p + last) // 2
    while low:
        below = nodes[:, 2 * low : 2 * high + 2]
        nodes[:, low : high + 1] = below[:, ::2] + below[:, 1::2]
        low, high = low // 2, high // 2


def _leaf(nodes: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds a code point (the last one with text, if beyond the end), and where it starts."""
    p = nodes.shape[1] // 2
    position = max(min(position, int(nodes[0, 1]) - 1), 0)
    node, start = 1, 0
    while node < p:
        node *= 2
        if position - start >= (left := int(nodes[0, node])) and nodes[0, node + 1]:
            start += left
            node += 1
    return node - p, start


def apply_edits(text: str, nodes: np.ndarray, edits: list[tuple[int, int, str]], words: Vocabulary) -> tuple[str, int]:
    """The edited text, and how many code points were encoded for it; ``nodes`` is brought up to date.

    An edit puts ``text`` in the place of code points ``start`` to ``stop`` (end exclusive) of the original. Places
    beyond the text count as its end, and an edit that overlaps an earlier one has no effect.
    """
    chosen, free, encoded = [], 0, 0
    for start, stop, new in sorted(edits, key=lambda e: e[:2]):
        start = min(start, len(text))
        if start >= free:
            free = max(start, min(stop, len(text)))
            chosen.append((start, free, new))
    for start, stop, new in reversed(chosen):  # from the end, so that earlier places keep their numbers
        text = text[:start] + new + text[stop:]
        grown = len(new) - (stop - start)
        first, begin = _leaf(nodes, start - 2)  # a piece is settled by what comes up to two code points after it
        last, at = _leaf(nodes, stop)
        while True:
            end = at + int(nodes[0, nodes.shape[1] // 2 + last]) + grown
            region = np.frombuffer(text[begin : end + _LOOKAHEAD].encode("utf-32-le"), np.uint32)
            starts = piece_starts(region, np.array([0, len(region)]))
            if end >= len(text) or end - begin in starts:
                break
            last, at = _leaf(nodes, end - grown)
        cuts = [*starts[starts < end - begin].tolist(), end - begin]
        part = text[begin:end]
        tokens = sum(len(words.pieces[part[a:b].encode()]) // 4 for a, b in zip(cuts, cuts[1:]) if b > a)
        leaves = nodes[:, nodes.shape[1] // 2 :]
        leaves[:, first : last + 1] = 0
        leaves[:, first] = end - begin, tokens
        _renew(nodes, first, last)
        encoded += end - begin
    return text, encoded


def token_trees(text: Column, path: str) -> Column:
    """Struct of ``n_tokens`` (long) and ``tree`` (binary) for each text. NULL counts as the empty text."""

    @F.arrow_udf("struct<n_tokens:bigint,tree:binary>")
    def build(texts: pa.Array) -> pa.Array:
        words, totals, trees = vocabulary(path), [], []
        for block in text_blocks(texts):
            pieces, firsts, starts = text_pieces(block)
            sizes = np.fromiter(map(len, map(words.pieces.__getitem__, pieces)), np.int64, len(pieces)) // 4
            for i in range(len(firsts) - 1):
                leaves = np.arange(firsts[i], firsts[i + 1], LEAF_PIECES)
                if len(leaves):
                    chars = np.diff(starts[leaves], append=starts[firsts[i + 1]])
                    nodes = _tree(chars, np.add.reduceat(sizes[: firsts[i + 1]], leaves))
                else:
                    nodes = np.zeros((2, 2), np.uint32)
                totals.append(int(nodes[1, 1]))
                trees.append(nodes.tobytes())
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(trees, pa.binary())], ["n_tokens", "tree"])

    return build(text)


def edited(text: Column, tree: Column, edits: Column, path: str) -> Column:
    """Struct of the edited ``text``, its ``tree``, ``n_tokens`` and ``n_encoded`` (code points encoded again).

    ``edits`` is of type :data:`EDITS`; a missing place or text stands for 0 or no text. Rows without edits give NULL.
    """
    kind = pa.struct([("text", pa.string()), ("tree", pa.binary()), ("n_tokens", pa.int64()), ("n_encoded", pa.int64())])

    @F.arrow_udf("struct<text:string,tree:binary,n_tokens:bigint,n_encoded:bigint>")
    def edit(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        words, rows = vocabulary(path), []
        for i in range(len(edits)):
            if not (wanted := edits[i].as_py()):
                rows.append(None)
                continue
            nodes = np.frombuffer(trees[i].as_py(), np.uint32).reshape(2, -1).copy()
            asked = [(max(e["start"] or 0, 0), e["stop"] or 0, e["text"] or "") for e in wanted if e]
            text, encoded = apply_edits(texts[i].as_py() or "", nodes, asked, words)
            rows.append({"text": text, "tree": nodes.tobytes(), "n_tokens": int(nodes[1, 1]), "n_encoded": encoded})
        return pa.array(rows, kind)

    return edit(text, tree, edits)


def masking_edits(text: Column, patterns: dict[str, str] = PERSONAL_DATA) -> Column:
    """Edits that put a mask in the place of every match of its pattern; of matches that overlap, the first stays."""

    @F.arrow_udf(EDITS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("text", pa.string())]))
        compiled = {mask: re.compile(pattern) for mask, pattern in patterns.items()}
        rows = []
        for text in texts:
            text, found = text.as_py() or "", []
            for mask, pattern in compiled.items():
                if mask != "[email]" or "@" in text:
                    found += [{"start": m.start(), "stop": m.end(), "text": mask} for m in pattern.finditer(text)]
            rows.append(found)
        return pa.array(rows, kind)

    return find(text)


def count_after_edits(documents: DataFrame, edits: Column, path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens_before``, ``n_edits``, ``n_tokens`` and ``n_encoded`` to each row, and edit its text.

    Columns of the added names are replaced. Rows without edits keep their text (NULL stays NULL) and count.
    """
    bound_batches(documents.sparkSession)
    added = ("n_tokens_before", "n_edits", "n_tokens", "n_encoded")
    others = [F.col(f"row.`{c}`") for c in documents.drop(*added, text).columns]
    rows = documents.select(
        F.struct(*documents.columns).alias("row"), token_trees(F.col(text), path).alias("old"), edits.alias("edits")
    )
    changed = F.size("edits") > 0
    rows = rows.withColumn("new", edited(F.when(changed, F.col(f"row.`{text}`")), F.col("old.tree"), F.col("edits"), path))
    return rows.select(
        *others,
        F.when(changed, F.col("new.text")).otherwise(F.col(f"row.`{text}`")).alias(text),
        F.col("old.n_tokens").alias("n_tokens_before"),
        F.greatest(F.size("edits"), F.lit(0)).cast("long").alias("n_edits"),
        F.coalesce("new.n_tokens", "old.n_tokens").alias("n_tokens"),
        F.coalesce("new.n_encoded", F.lit(0)).cast("long").alias("n_encoded"),
    )

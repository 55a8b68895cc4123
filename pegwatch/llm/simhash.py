"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are cut into segments of two bits, and each segment's bit count is a
coordinate. The Manhattan distance of two such points never exceeds the number of
bits that differ. Two points at distance 3 or less agree on every coordinate of at
least three of six groups, so a point is placed in one grid cell for each choice of
three groups, and only points that share a cell are compared: first by Manhattan
distance, then bit by bit. A crowded cell is cut into blocks, and each pair of
blocks is compared on its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.arrays import TextBlock, bound_batches, text_blocks, word_bounds
from pegwatch.llm.near_duplicates import components
from pegwatch.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3  # that linked fingerprints differ in
GROUPS, AGREEING = 6, 3  # of segments; three differing bits leave three groups alike
EVEN_BITS = 0x5555555555555555
BLOCK = 1024  # points of a cell that are compared with as many others at once
TASK_POINTS = 100_000  # placed points that one task compares, on average
PAIRS_AT_ONCE = 4_000_000
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _bit_counts(hashes: np.ndarray, owner: np.ndarray, documents: int) -> np.ndarray:
    """How many hashes of each document have each of the 64 bits."""
    counts = np.zeros((documents, 64), np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part, own = hashes[first : first + (1 << 16)], owner[first : first + (1 << 16)]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        edges = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        counts[own[edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
    return counts


def _fingerprints(block: TextBlock) -> np.ndarray:
    """The fingerprint of each document of a block."""
    starts, ends, firsts = word_bounds(block)
    # With one space between words, every shingle is a slice.
    sizes = ends - starts + 1
    ends_at = np.cumsum(sizes) - 1
    starts_at = ends_at + 1 - sizes
    kept = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(kept, starts, 1)
    np.add.at(kept, ends, -1)
    spaced = np.full(int(sizes.sum()), 0x20, np.uint8)
    own = np.ones(len(spaced), bool)
    own[ends_at] = False
    spaced[own] = block.data[np.cumsum(kept[:-1]).astype(bool)]
    text = spaced.tobytes().translate(_LOWER)

    documents = len(firsts) - 1
    counts = np.diff(firsts)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(documents), shingles)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + firsts[owner]
    last = np.minimum(place + SHINGLE_WORDS, firsts[owner + 1]) - 1
    digest = xxhash.xxh64_intdigest
    values = [digest(text[a:b], HASH_SEED) for a, b in zip(starts_at[place].tolist(), ends_at[last].tolist())] if len(owner) else []
    ones = _bit_counts(np.array(values, np.uint64), owner, documents)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprint(text: Column) -> Column:
    """64-bit SimHash of the word 3-grams, as long. Texts that are NULL or have no word get 0.

    A-Z count as lower case, repeated shingles count each time, and a text of one or two words is one shingle.
    """

    @F.arrow_udf("bigint")
    def sign(texts: pa.Array) -> pa.Array:
        found = [_fingerprints(block) for block in text_blocks(texts)]
        return pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))

    return sign(text)


def segment_counts(bits: Column) -> Column:
    """Bit counts of the two-bit segments in unary (00, 01 or 11), so that differing bits are their Manhattan distance."""
    high = F.shiftrightunsigned(bits, 1)
    even = F.lit(EVEN_BITS)
    return bits.bitwiseOR(high).bitwiseAND(even).bitwiseOR(F.shiftleft(bits.bitwiseAND(high).bitwiseAND(even), 1))


def _cells(counts: Column) -> Column:
    """One cell for each choice of groups: the choice and the counts of its segments."""
    edges = [2 * round(32 * k / GROUPS) for k in range(GROUPS + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(choice) for choice in combinations(masks, AGREEING)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]
    return F.array(*[F.struct(F.lit(k).alias("choice"), counts.bitwiseAND(F.lit(mask)).alias("counts")) for k, mask in enumerate(signed)])


def _close(bits: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether pairs of points are near: by Manhattan distance, then by the bits themselves."""
    near = np.flatnonzero(np.bitwise_count(counts[left] ^ counts[right]) <= MOST_BITS)
    return near[np.bitwise_count(bits[left[near]] ^ bits[right[near]]) <= MOST_BITS]


def _spanning(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` points, the first one that links connect it to."""
    lead = np.arange(size)
    while True:
        new = lead.copy()
        least = np.minimum(lead[left], lead[right])
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if np.array_equal(new, lead):
            return lead
        lead = new


def _compare(table: pa.Table) -> pa.Table:
    """Links that connect what is near within each cell (or pair of blocks of one), at most one for each point."""
    table = table.sort_by([("cell", "ascending"), ("side", "ascending"), ("bits", "ascending")])
    cell, side = table["cell"].to_numpy(), table["side"].to_numpy()
    bits, counts = (table[c].to_numpy().view(np.uint64) for c in ("bits", "counts"))
    edges = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
    a, b, first = [], [], 0
    while first < len(edges) - 1:
        # As many cells at once as keep the number of pairs bounded.
        work = np.cumsum(np.diff(edges[first : first + BLOCK]) ** 2)
        last = first + max(1, int(np.searchsorted(work, PAIRS_AT_ONCE)))
        low, high = edges[first], edges[min(last, len(edges) - 1)]
        stop = np.repeat(edges[first + 1 : last + 1], np.diff(edges[first : last + 1]))
        here = np.arange(low, high)
        links = [np.zeros((2, 0), np.int64)]
        for lag in range(1, int((stop - here).max(initial=0))):
            left = here[here + lag < stop]
            left = left[(side[left] == 0) | (side[left] != side[left + lag])]  # two of one block meet elsewhere
            found = _close(bits, counts, left, left + lag)
            links.append(np.stack([left[found], left[found] + lag]))
        left, right = np.concatenate(links, axis=1) - low
        lead = _spanning(left, right, high - low)
        moved = np.flatnonzero(lead != np.arange(high - low))
        a.append(bits[low + moved])
        b.append(bits[low + lead[moved]])
        first = last
    empty = [np.zeros(0, np.uint64)]
    return pa.table({"a": np.concatenate(a or empty).view(np.int64), "b": np.concatenate(b or empty).view(np.int64)})


def near_links(points: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``bits`` which differ in 3 bits or fewer, without listing all pairs."""
    ensure_checkpoint_dir(points.sparkSession)
    placed = points.select("bits", segment_counts(F.col("bits")).alias("counts"))
    placed = placed.withColumn("cell", F.explode(_cells(F.col("counts")))).withColumn("cell", F.xxhash64("cell"))
    shared = placed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    # Sizes are guessed from before points were placed, so each join is told to stay among the executors.
    meeting = placed.join(shared.hint("merge"), "cell").checkpoint()
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("bits"), blocks).cast("int")
    dealt = meeting.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("cell", F.when(F.col("n") > BLOCK, F.xxhash64("cell", F.least("own", "with"), F.greatest("own", "with"))).otherwise(F.col("cell")))
    tasks = meeting.count() // TASK_POINTS + 1
    dealt = dealt.select(F.pmod("cell", F.lit(tasks)).alias("task"), "cell", F.signum(F.col("own") - F.col("with")).alias("side"), "bits", "counts")
    return dealt.groupBy("task").applyInArrow(_compare, "a bigint, b bigint")


def fingerprint_components(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The latter is the smallest key that a chain of links reaches; fingerprints are linked if they differ in 3 bits or
    fewer. Rows that repeat a key or have none are documents of their own; the component of rows without any key is NULL.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    signed = documents.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("bits")).checkpoint()
    points = signed.groupBy("bits").agg(F.min("key").alias("least"))
    roots = components(near_links(points.select("bits")))
    rooted = points.join(roots.hint("merge"), F.col("bits") == F.col("node"), "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least.hint("merge"), "root").select("bits", "component_id")
    return signed.join(named.hint("merge"), "bits").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")

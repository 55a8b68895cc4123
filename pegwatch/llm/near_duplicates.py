"""Group documents whose word 5-grams overlap: all pairs with a Jaccard similarity of 0.8 or more.

Copies with the same words collapse first. A forest of prefix tries over MinHash
signatures then finds texts that may be similar: each trie is a column of labels
whose order is that of its leaves, and a text meets those under the same prefix.
Prefixes start at full length where a place is crowded, and are shortened there
only until the text's trees together reach the target recall. Texts that meet are
screened by their whole signatures, so a common footer alone joins nobody, and
what is left is compared exactly in blocks. No step lists the pairs of a group:
blocks report a number of links per document and a tree that spans them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pegwatch.llm.arrays import TextBlock, bound_batches, mix, packed, text_blocks, window_hashes, word_bounds, word_hashes
from pegwatch.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 20
LEVELS = 8  # of a trie; a label has one byte of a MinHash value for each, the first level in its highest byte
SHORT = 5  # levels of the shortest prefix
RECALL = 0.999  # of pairs at exactly the least similarity; closer pairs are found more surely
CROWD = 200  # texts under a short prefix from which longer ones are tried
LIKELY = 0.64  # share of equal signature bytes below which no pair is compared; 5 standard deviations under SIMILARITY
BLOCK = 1000  # documents of one group that are compared with as many others at once
SCREEN_BLOCK = 8000  # the same for signatures
TASK_TEXTS = 2000  # texts whose small groups share a task


def short_trees(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """In how many trees a text must be searched by its short prefix, if whole labels serve in the others."""
    missed_short, missed_long = 1 - similarity**SHORT, 1 - similarity**LEVELS
    return next((n for n in range(TREES) if missed_short**n * missed_long ** (TREES - n) <= 1 - recall), TREES)


def _shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each document's word 5-grams, their bounds by document, and a hash of all its words.

    A text of one to four words has one shingle, all of it.
    """
    starts, ends, firsts = word_bounds(block)
    words = word_hashes(block, starts, ends)
    document = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    windows = window_hashes(words, SHINGLE_WORDS)
    whole = np.arange(len(windows)) + SHINGLE_WORDS <= firsts[document[: len(windows)] + 1]
    place = np.arange(len(words), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + (place - firsts[document].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)))])
    contents = mix(sums[firsts[1:]] - sums[firsts[:-1]])
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    owner = np.concatenate([document[: len(windows)][whole], short])
    values = np.concatenate([windows[whole], contents[short]])
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(len(firsts))), contents


def _signed(text: Column) -> Column:
    """Struct of ``content`` (NULL for texts without words) and ``trees``, the label in each trie."""

    @F.arrow_udf("struct<content:bigint,trees:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        seeds = np.random.default_rng(11).integers(1, 2**63, (2, TREES * LEVELS), np.uint64)
        contents, labels = [np.zeros(0, np.uint64)], [np.zeros((0, TREES), np.uint64)]
        for block in text_blocks(texts):
            values, bounds, content = _shingles(block)
            full = np.flatnonzero(np.diff(bounds))
            own = np.zeros((len(content), TREES), np.uint64)
            for place in range(TREES * LEVELS if len(full) else 0):
                a, b = seeds[:, place]
                least = np.minimum.reduceat((values ^ b) * (a | np.uint64(1)), bounds[full])
                tree, level = divmod(place, LEVELS)
                own[full, tree] |= mix(least) >> np.uint64(56) << np.uint64(56 - 8 * level)
            content[np.diff(bounds) == 0] = 0
            contents.append(content)
            labels.append(own)
        contents, labels = np.concatenate(contents), np.concatenate(labels)
        trees = pa.ListArray.from_arrays(pa.array(np.arange(len(contents) + 1, dtype=np.int32) * TREES), pa.array(labels.ravel().view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(contents.view(np.int64), mask=contents == 0), trees], ["content", "trees"])

    return sign(text)


def _places(texts: DataFrame) -> DataFrame:
    """Where in the forest texts meet: ``node``, ``trees``, ``root`` (the place) and ``n``, at least the texts there.

    A text starts with whole labels at crowded places. If its trees would then miss too many similar texts, it
    shortens its prefix at the least crowded of them, and a place opened by one text is open to all that are there.
    """

    def prefix(label: Column) -> Column:
        return F.shiftright(label, 8 * (LEVELS - SHORT))

    prefixes = texts.select("node", F.posexplode("trees").alias("tree", "label")).select("node", "tree", prefix(F.col("label")).alias("prefix"))
    shared = prefixes.groupBy("tree", "prefix").agg(F.count("*").alias("n")).where("n > 1")
    met = prefixes.join(shared, ["tree", "prefix"]).groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "tree"))).alias("met"))
    met = met.join(texts.select("node", "trees"), "node").checkpoint()
    crowded = F.filter("met", lambda m: m["n"] > CROWD)
    lacking = F.greatest(F.lit(0), F.size(crowded) - (TREES - short_trees()))
    opened = met.select("trees", F.explode(F.slice(crowded, F.lit(1), lacking)).alias("m"))
    label = F.element_at("trees", F.col("m.tree") + 1)
    opened = opened.select("m.tree", prefix(label).alias("prefix")).distinct()
    rows = met.select("node", "trees", F.explode("met").alias("m")).select("node", "trees", "m.n", "m.tree", label.alias("label"), prefix(label).alias("prefix"))
    short, whole = F.xxhash64("tree", "prefix"), F.xxhash64("tree", "label", F.lit("whole"))
    full = rows.where(F.col("n") > CROWD)
    return (
        rows.where(F.col("n") <= CROWD).select("node", "trees", "n", short.alias("root"))
        .union(full.join(opened, ["tree", "prefix"]).select("node", "trees", "n", short.alias("root")))
        .union(full.select("node", "trees", "n", whole.alias("root")))
    )


def _gather(signatures: np.ndarray) -> np.ndarray:
    """For each text of one place, the first one that a chain of likely pairs leads to.

    Each text is compared only with those that no chain has reached yet, so a crowd of copies takes one pass.
    """
    lead, left = np.arange(len(signatures)), np.arange(len(signatures))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = (signatures[left] == signatures[reached.pop()]).mean(1) >= LIKELY
            lead[left[near]] = first
            reached.extend(left[near])
            left = left[~near]
    return lead


def likely_links(texts: DataFrame, n_texts: int) -> DataFrame:
    """Links (a, b) that connect all texts which meet in the forest and have similar signatures.

    Takes ``node`` and ``trees``, and about how many texts there are.
    """

    def screen(table: pa.Table) -> pa.Table:
        table, edges = _by_block(table)
        node = table["node"].to_numpy()
        signatures = table["trees"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(node), -1)
        first = np.repeat(edges[:-1], np.diff(edges))
        near = (signatures == signatures[first]).mean(1) >= LIKELY
        lead = np.where(near, first, np.arange(len(node)))
        apart = np.add.reduceat(~near, edges[:-1])
        for place in np.flatnonzero((apart > 0) & (np.diff(edges) > 2)):
            low, high = edges[place], edges[place + 1]
            lead[low:high] = low + _gather(signatures[low:high])
        found = np.flatnonzero(lead != np.arange(len(node)))
        return pa.table({"a": node[found], "b": node[lead[found]]})

    dealt = _dealt(_places(texts), SCREEN_BLOCK, n_texts)
    return dealt.groupBy("task").applyInArrow(screen, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each ``node`` with ``root``, its component's smallest. No link, no row.

    Alternates between linking all larger neighbours of a node to its smallest one, and all smaller neighbours; both
    keep components whole, and the number of steps grows with the logarithm of their size. No table goes through the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    larger = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    while not _are_stars(larger):
        both = _directed(larger)
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        stars = larger.join(least.hint("merge"), larger.b == least.n).select("a", F.col("m").alias("b")).union(least.where("n <> m").select("n", "m")).distinct()
        lead = stars.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        joined = stars.join(lead.hint("merge"), stars.a == lead.n).where("b <> m")
        larger = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lead.select("n", "m")).distinct().checkpoint()
    ends = larger.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("root")), F.struct(F.col("b").alias("node"), F.col("b").alias("root")))).alias("end"))
    return ends.select("end.*").distinct()


def _directed(links: DataFrame) -> DataFrame:
    """Each link in both directions."""
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*")


def _are_stars(larger: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour or is the smallest of its component."""
    smaller = F.sum((F.col("a") > F.col("b")).cast("int"))
    return _directed(larger).groupBy("a").agg(smaller.alias("links"), F.max(F.col("a") < F.col("b")).alias("leads")).where("links > 1 or links = 1 and leads").isEmpty()


def _compare(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each left document and each right one are similar enough, from the exact sizes of their sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column)[column] > 1  # a shingle of one document is in no intersection
    values, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[shared][order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(values), 2048):
        low, high = np.searchsorted(column, [first, first + 2048])
        part = np.zeros((len(sets), min(2048, len(values) - first)), np.float32)
        part[row[low:high], column[low:high] - first] = 1
        used = part.any(1)
        a, b = used[left], used[right]
        common[np.ix_(a, b)] += part[left[a]] @ part[right[b]].T
    either = sizes[left][:, None] + sizes[right][None, :] - common
    return (common > 0) & (common >= SIMILARITY * either - 1e-3)


def _dealt(members: DataFrame, block: int, n_texts: int) -> DataFrame:
    """Deal groups to tasks: a large group is cut into blocks, each pair of blocks (i, j) a task; small ones share tasks.

    Takes ``node``, ``root`` (the group) and ``n`` (its size); ``own`` is the block that a row belongs to.
    """
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumns({"i": F.least("own", "other_block"), "j": F.greatest("own", "other_block")}).drop("other_block")
    shared = F.pmod(F.xxhash64("root"), F.lit(1 + n_texts // TASK_TEXTS))
    return dealt.withColumn("task", F.when(F.col("n") > block, F.xxhash64("root", "i", "j")).otherwise(shared))


def _by_block(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """A task's rows in order of group and pair of blocks, and the bounds of each such part."""
    table = table.sort_by([("root", "ascending"), ("i", "ascending"), ("j", "ascending"), ("node", "ascending")])
    parts = [table[c].to_numpy() for c in ("root", "i", "j")]
    return table, np.concatenate([[0], np.flatnonzero(np.any([c[1:] != c[:-1] for c in parts], axis=0)) + 1, [len(table)]])


def _links(candidates: DataFrame, n_texts: int) -> DataFrame:
    """Exact links within groups: rows of ``node``, ``other`` (linked to it) and ``n_links``, to be summed by node.

    Takes ``node``, ``root``, ``n`` (documents in the group) and ``shingles``, and about how many texts there are.
    """

    def compare(table: pa.Table) -> pa.Table:
        table, edges = _by_block(table)
        node, own, i, j = (table[c].to_numpy() for c in ("node", "own", "i", "j"))
        sets = [np.frombuffer(v.as_py(), np.uint64) for c in table["shingles"].chunks for v in c]
        nodes, others, counts = [], [], []
        for low, high in zip(edges[:-1], edges[1:]):
            inner = i[low] == j[low]
            left = np.flatnonzero(own[low:high] == i[low])
            right = left if inner else np.flatnonzero(own[low:high] == j[low])
            if not len(left) or not len(right) or inner and len(left) < 2:
                continue
            linked = _compare(sets[low:high], left, right)
            if inner:
                np.fill_diagonal(linked, False)
            lead = _leads(linked, left, right)
            for side, links in ((left, linked), (right, linked.T))[: 1 if inner else 2]:
                found = side[links.any(1)]
                counts.append(links.sum(1)[links.any(1)])
                nodes.append(node[low + found])
                others.append(low + lead[found])
        empty = [np.zeros(0, np.int64)]
        nodes, others, counts = (np.concatenate(x or empty).astype(np.int64) for x in (nodes, others, counts))
        return pa.table({"node": nodes, "other": node[others], "n_links": counts})

    return _dealt(candidates, BLOCK, n_texts).groupBy("task").applyInArrow(compare, "node bigint, other bigint, n_links bigint")


def _leads(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each document, the first one that links connect it to."""
    lead = np.arange(max(left.max(), right.max()) + 1)
    while True:
        new = lead.copy()
        new[left] = np.minimum(new[left], np.where(linked, new[right], len(lead)).min(1))
        new[right] = np.minimum(new[right], np.where(linked, new[left][:, None], len(lead)).min(0))
        if np.array_equal(new, lead):
            return lead
        lead = new


def _text_classes(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Each row's ``key`` and ``content``, and for each content its class.

    The class of a text is ``class_id`` with ``lead``, the smallest key in the class and one content under that key.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    raw = F.xxhash64("text")
    signed = rows.select("key", raw.alias("raw"), _signed(F.col("text")).alias("s")).select("key", "raw", "s.*").checkpoint()
    usable = signed.where("content is not null and key is not null")
    texts = usable.groupBy("content").agg(F.min(F.struct("key", "raw")).alias("first"), F.count("*").alias("n_copies"), F.first("trees").alias("trees"))
    texts = texts.select("content", F.col("first.key").alias("first_key"), F.col("first.raw").alias("first_raw"), "n_copies", "trees")
    n_texts = signed.count()
    groups = components(likely_links(texts.select(F.col("content").alias("node"), "trees"), n_texts))
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))

    @F.arrow_udf("struct<content:bigint,shingles:binary>")
    def shingles(texts: pa.Array) -> pa.Array:
        parts, kinds = [], [("content", pa.int64()), ("shingles", pa.binary())]
        for block in text_blocks(texts):
            values, bounds, contents = _shingles(block)
            sets = [np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]
            columns = [pa.array(contents.view(np.int64)), packed(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))]
            parts.append(pa.StructArray.from_arrays(columns, ["content", "shingles"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(kinds))

    # A key may stand for many texts, so the one that is meant is known by its hash too.
    wanted = groups.join(sizes, "root").join(texts.select(F.col("content").alias("node"), "first_key", "first_raw"), "node")
    meant = (F.col("key") == F.col("first_key")) & (F.col("raw") == F.col("first_raw"))
    candidates = rows.withColumn("raw", raw).join(wanted, meant).select("node", "root", "n", shingles("text").alias("found"))
    candidates = candidates.where(F.col("found.content") == F.col("node")).dropDuplicates(["node"])
    links = _links(candidates.select("node", "root", "n", F.col("found.shingles").alias("shingles")), n_texts).checkpoint()
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = texts.drop("trees", "first_raw").join(counts, F.col("content") == F.col("node"), "left").drop("node")
    named = named.join(classes, F.col("content") == F.col("node"), "left").withColumn("root", F.coalesce("root", "content"))
    leads = named.groupBy("root").agg(F.min(F.struct("first_key", "content")).alias("lead"))
    named = named.join(leads, "root").select(
        "content", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("lead.first_key").alias("class_id"), F.col("lead.content").alias("lead")
    )
    return signed.select("key", "content"), named


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``class_id`` (the smallest key of its group), ``n_links`` and ``n_copies``.

    ``n_links`` counts the different texts that are similar to the document's, ``n_copies`` the rows with the same
    words, itself included. Keys are integers. Texts that are NULL or have no words are alone, and rows with a NULL
    key get a NULL class. Different texts under one key are documents of their own.
    """
    signed, named = _text_classes(documents, key, text)
    return signed.join(named, "content", "left").select(
        F.col("key").alias(key),
        F.when(F.col("key").isNotNull(), F.coalesce("class_id", "key")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def _content(text: Column) -> Column:
    """Hash of a text's words, 0 if it has none."""

    @F.arrow_udf("bigint")
    def content(texts: pa.Array) -> pa.Array:
        found = [np.where(np.diff(bounds) > 0, contents, 0) for _, bounds, contents in map(_shingles, text_blocks(texts))]
        return pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))

    return content(text)


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Leave one document of each class, one with its smallest key; of rows that repeat key and text, one.

    Texts without words and rows without a key stay.
    """
    _, named = _text_classes(documents, key, text)
    grouped = named.where("n_copies > 1 or n_links > 0").select(F.col("content").alias("_content"), "class_id", "lead")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    told = documents.select(row.alias("_row"), _content(F.col(text)).alias("_own"))
    told = told.join(grouped, F.col("_own") == F.col("_content"), "left")
    chosen = (F.col("_own") == F.col("lead")) & (F.col(f"_row.{key}") == F.col("class_id"))
    alone = F.col("_content").isNull() | F.col(f"_row.{key}").isNull()
    return told.where(alone | chosen).select("_row.*").dropDuplicates([key, text])

"""Remove passages that an earlier document, or an earlier place of the same one, already holds.

Every window of consecutive words gets a Rabin-Karp hash. Hashes meet in
buckets, where those that occur more than once give away all windows but the
first; windows that overlap merge into the longest stretches to remove. Hashes
travel packed, by batch and bucket, as they outnumber documents by far.
"""

from __future__ import annotations

from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pegwatch.llm.arrays import bound_batches, packed, text_blocks, window_hashes, word_bounds, word_hashes

WINDOW_WORDS = 20
BUCKET_BYTES = 16 << 20  # text whose windows, or whose documents, one group holds
_HASHES = "bucket int, keys binary, firsts binary, gaps binary, hashes binary"
_MARKS = "bucket int, keys binary, starts binary"


def _buckets(size: int) -> int:
    """A prime number of buckets, so that keys in steps spread evenly."""
    n = max(2, size // BUCKET_BYTES + 1)
    while not all(n % d for d in range(2, isqrt(n) + 1)):
        n += 1
    return n


def _later(hashes: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one at an earlier place, and which is the first of its hash."""
    order = np.argsort(hashes, kind="stable")
    found = hashes[order]
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    later, first = np.zeros(len(found), bool), np.ones(len(found), bool)
    single = new & np.append(new[1:], True)
    many = order[~single]
    if len(many):
        many = many[np.lexsort((starts[many], keys[many], hashes[many]))]
        head = np.ones(len(many), bool)
        head[1:] = hashes[many[1:]] != hashes[many[:-1]]
        lead = many[np.flatnonzero(head)[np.cumsum(head) - 1]]
        first[many] = head
        later[many] = (keys[many] != keys[lead]) | (starts[many] != starts[lead])
    return later, first


def _mark_rows(keys: np.ndarray, starts: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Windows to remove, packed by the bucket of their document."""
    home = np.mod(keys, buckets)
    order = np.argsort(home, kind="stable")
    names, at = np.unique(home[order], return_index=True)
    bounds = np.append(at, len(order))
    columns = [pa.array(names.astype(np.int32)), packed(keys[order], bounds), packed(starts[order].astype(np.uint32), bounds)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "starts"])


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Cut from ``text`` each word that lies in a window of ``size`` words found earlier, and add ``n_words``, ``n_removed``.

    Earlier means a smaller integer key, or the same key and an earlier start; a NULL key comes first. What is left is
    joined by single spaces. Rows that share a key do not count as earlier than each other at the same start. NULL
    texts become empty. Columns of the added names are replaced; the other columns stay.
    """
    bound_batches(documents.sparkSession)
    documents = documents.drop("n_words", "n_removed")
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = _buckets(total)
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))

    def hash_windows(batches):
        for batch in batches:
            keys, first = batch.column("key").to_numpy(zero_copy_only=False), 0
            for block in text_blocks(batch.column("text"), 4 << 20):
                starts, ends, firsts = word_bounds(block)
                own, first = keys[first : first + len(firsts) - 1], first + len(firsts) - 1
                hashes = window_hashes(word_hashes(block, starts, ends), size)
                counts = np.diff(firsts)
                document = np.repeat(np.arange(len(own)), counts)[: len(hashes)]
                inside = np.arange(len(hashes)) + size <= firsts[document + 1]
                flat, hashes, document = np.flatnonzero(inside), hashes[inside], document[inside]
                if not len(flat):
                    continue
                later, lead = _later(hashes, own[document], flat - firsts[document])
                if later.any():  # known to go without asking others; only the first of each hash is sent on
                    marks = _mark_rows(own[document[later]], (flat - firsts[document])[later], buckets)
                    nothing = pa.nulls(len(marks), pa.binary())
                    yield pa.RecordBatch.from_arrays([*marks.columns, nothing, nothing], ["bucket", "keys", "firsts", "gaps", "hashes"])
                flat, hashes = flat[lead], hashes[lead]
                bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                names, at = np.unique(bucket[order], return_index=True)
                rows = []
                for name, own_flat, own_hashes in zip(names, np.split(flat[order], at[1:]), np.split(hashes[order], at[1:])):
                    gaps = np.diff(own_flat, prepend=0)
                    gaps = gaps.astype(np.uint16 if gaps.max() < 65536 else np.uint32)
                    rows.append((int(name), own.tobytes(), firsts[:-1].astype(np.uint32).tobytes(), gaps.tobytes(), own_hashes.tobytes()))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "firsts", "gaps", "hashes"])

    def find_repeats(table: pa.Table) -> pa.Table:
        out, all_keys, all_starts, all_hashes = [], [], [], []
        for row in table.to_batches():
            for keys, firsts, gaps, hashes in zip(*(row.column(c) for c in ("keys", "firsts", "gaps", "hashes"))):
                keys, firsts = np.frombuffer(keys.as_py(), np.int64), np.frombuffer(firsts.as_py(), np.uint32).astype(np.int64)
                if not hashes.is_valid:
                    out.append(_mark_rows(keys, firsts, buckets))
                    continue
                hashes, gaps = np.frombuffer(hashes.as_py(), np.uint64), gaps.as_py()
                flat = np.cumsum(np.frombuffer(gaps, np.uint16 if len(gaps) == 2 * len(hashes) else np.uint32), dtype=np.int64)
                document = np.searchsorted(firsts, flat, side="right") - 1
                all_keys.append(keys[document])
                all_starts.append((flat - firsts[document]).astype(np.uint32))
                all_hashes.append(hashes)
        if all_hashes:
            keys, starts = np.concatenate(all_keys), np.concatenate(all_starts)
            later, _ = _later(np.concatenate(all_hashes), keys, starts)
            out.append(_mark_rows(keys[later], starts[later], buckets))
        return pa.Table.from_batches(out, pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("starts", pa.binary())]))

    names = documents.columns
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(rows: pa.Table, marks: pa.Table) -> pa.Table:
        found = [np.frombuffer(b"".join(v.as_py() for c in marks[name].chunks for v in c), kind) for name, kind in (("keys", np.int64), ("starts", np.uint32))]
        order = np.argsort(found[0], kind="stable")
        keys, starts = found[0][order], found[1][order]
        own = rows["_key"].to_numpy()
        low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, side="right")
        texts, sizes, removed = [], [], []
        for value, a, b in zip((v for c in rows[text].chunks for v in c), low, high):
            words = (value.as_py() or "").encode().split()
            sizes.append(len(words))
            if a < b:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, starts[a:b], 1)
                np.add.at(edges, np.minimum(starts[a:b].astype(np.int64) + size, len(words)), -1)
                words = list(compress(words, np.cumsum(edges[:-1]) == 0))
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words).decode())
        columns = [pa.array(texts, pa.string()) if name == text else rows[name] for name in names]
        return pa.Table.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], [*names, "n_words", "n_removed"])

    hashes = documents.select(place.alias("key"), F.col(text).alias("text")).mapInArrow(hash_windows, _HASHES)
    marks = hashes.groupBy("bucket").applyInArrow(find_repeats, _MARKS)
    homes = documents.withColumns({"_key": place, "_home": F.pmod(place, F.lit(buckets)).cast("int")})
    return homes.groupBy("_home").cogroup(marks.groupBy("bucket")).applyInArrow(cut, schema)

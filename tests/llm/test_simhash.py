import random

import pytest
import xxhash
from pyspark.sql import functions as F

from pegwatch.llm import simhash


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(points):
    """The smallest key of each row's component, from all pairs of (key, bits)."""
    root = list(range(len(points)))
    for _ in range(len(points)):
        before = list(root)
        for i, (_, a) in enumerate(points):
            for j, (_, b) in enumerate(points[:i]):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    keys = {}
    for (key, _), r in zip(points, root):
        if key is not None:
            keys[r] = min(key, keys.get(r, key))
    return [keys.get(r) for r in root]


def test_components_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    words = [f"W{i}é" for i in range(300)]
    texts = [None, "", " \n", "one", "one TWO", "x" * 5000, "one", "a\x1cb c d", "ÀB c"]
    for _ in range(40):
        own = rng.choices(words, k=rng.randrange(3, 200))
        texts.append(" ".join(own))
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = "changed"
            texts.append("\t".join(own))
    rows = [(i if i % 9 else None if i % 2 else 7, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    out = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash.fingerprint_components(frame).collect()), key=repr)
    points = [(k, plain_fingerprint(t)) for k, t, _ in rows]
    expected = [(k, f"{b:016x}", c) for (k, b), c in zip(points, plain_components(points))]
    assert out == sorted(expected, key=repr)
    assert len({r[2] for r in expected}) < len({r[1] for r in expected}) < len(rows)
    assert simhash.fingerprint_components(frame.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("block", [4, 1024])
def test_links_connect_every_near_pair(spark, block, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(5)
    bits = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        seed = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            bits.add(seed)
            for _ in range(rng.randrange(1, 5)):
                seed ^= 1 << rng.randrange(64)
    bits = sorted(bits)
    signed = [b - 2**64 if b >> 63 else b for b in bits]
    links = simhash.near_links(spark.createDataFrame([(b,) for b in signed], "bits long"))
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    parts = {}
    for b, s, plain in zip(bits, signed, plain_components([(i, b) for i, b in enumerate(bits)])):
        parts.setdefault(plain, set()).add(roots.get(s, s))
    assert all(len(p) == 1 for p in parts.values()) and len(set().union(*parts.values())) == len(parts)


def test_distance_of_segment_counts_never_exceeds_differing_bits(spark):
    rng = random.Random(9)
    pairs = [(rng.getrandbits(64) - 2**63, rng.getrandbits(64) - 2**63) for _ in range(200)]
    frame = spark.createDataFrame(pairs, "a long, b long")
    out = frame.select("a", "b", F.bit_count(simhash.segment_counts(F.col("a")).bitwiseXOR(simhash.segment_counts(F.col("b")))).alias("d"))
    for r in out.collect():
        segments = [((r.a >> s) & 3).bit_count() - ((r.b >> s) & 3).bit_count() for s in range(0, 64, 2)]
        assert r.d == sum(map(abs, segments)) <= ((r.a ^ r.b) & (2**64 - 1)).bit_count()


def test_no_table_is_broadcast(spark):
    rows = [(i, f"a b c d e f g h i j k l m n o p {i % 40}") for i in range(200)]
    limit = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1b")  # any broadcast fails
    try:
        out = simhash.fingerprint_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set(limit, before)
    assert sorted(r.doc_id for r in out) == list(range(200))

import collections
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pegwatch.llm import alignment

ODD = [None, "", " ", "  a  b ", "a\n  b\t c", "it's 'quoted'", "x" * 4000, "<|endoftext|> <s> <0x41>", "é中😀 ́\x1c\x85 z", "a▁b", "ﬁ ½   ", "\x00a", "\r\n \r\n q"]


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def made_up_texts(n):
    rng = random.Random(4)
    words = ["the", "Tokenizer", "anblewh", "sttible", "oftionnten", "élève", "12345", "don't", "...", "中文", "\n", "  ", "😀"]
    return [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(n)]


def plain_alignment(text, a, b):
    """Tokens with their ends by the two libraries, then groups and links by comparing all of them."""
    a_bytes, model = a
    tokenizer, pieces = b
    space = (" " + text).encode()
    sides = [[(i, a_bytes(i)) for i in model.encode(" " + text, add_special_tokens=False).ids], [(i, pieces[i]) for i in tokenizer.encode(text)]]
    if any(b"".join(t for _, t in side) != space for side in sides):
        return None
    spans = []
    for side in sides:
        at, own = 0, []
        for i, token in side:
            own.append((i, at, at + len(token)))
            at += len(token)
        spans.append(own)
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [[[i for i, s, e in own if low <= s and e <= high] for own in spans] for low, high in zip([0, *cuts], cuts)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f)]
    return len(spans[0]), len(spans[1]), groups, links


def test_groups_and_counts_equal_a_plain_comparison(spark, paths):
    model = Tokenizer.from_file(paths[0])
    model.encode_special_tokens = True
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    pieces = [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    texts = ODD + made_up_texts(60) + ["the the", "the the"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "the", "clash")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    out = {r.doc_id: r for r in alignment.support_links(alignment.align_documents(frame, *paths)).collect()}
    assert len(out) == len(rows)
    found = {}
    for key, text, _ in rows:
        found[key] = text and plain_alignment(text, (lambda i: bytes(map(byte_of.__getitem__, model.id_to_token(i))), model), (tokenizer, pieces))
    counts = collections.Counter(link for f in found.values() if f for link in set(f[3]))
    highest = collections.defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for key, plain in found.items():
        r = out[key]
        if not plain:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == (0, 0, 0, 0, "", 0, 0)
            continue
        n_a, n_b, groups, links = plain
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
        assert r.n_best == sum(counts[x] == highest[x[0]] for x in links) and r.count_sum == sum(counts[x] for x in links)
    assert sum(bool(f) for f in found.values()) > 60


def test_groups_of_made_up_ends():
    rng = random.Random(8)
    for _ in range(300):
        size = rng.randrange(1, 60)
        both = {e for e in range(1, size) if rng.random() < 0.5} | {size}
        a, b = ({e for e in range(1, size) if rng.random() < chance} | both for chance in (0.1, rng.random()))
        a, b = sorted(a), sorted(b)
        pairs, closes = alignment.aligned_groups(a, b)
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
        assert sorted(map(tuple, pairs.tolist())) == links
        assert sorted(a[i] for i, _ in pairs[closes].tolist()) == sorted(set(a) & set(b))


def test_empty_tables_are_aligned(spark, paths):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.support_links(alignment.align_documents(frame, *paths)).count() == 0
    nothing = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [r.n_a for r in alignment.align_documents(nothing.where(F.lit(True)), *paths).collect()] == [0, 0]

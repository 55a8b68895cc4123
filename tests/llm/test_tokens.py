import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from pegwatch.llm import byte_bpe, edit_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", "'", "'s", "a'ret it's", " ' 's\n's", "x" * 3000, " " * 60, "ab" * 900, "a \n\t b  ", "é中😀́.\x1c\x85", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    signs = "abstmdrevl' '' \n\t  0123!?é中😀 ́.\x1c\x85"
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_ids_and_offsets_equal_the_tokenizer_library(spark, path, reference):
    texts = ODD + made_up_texts(3000)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, None, "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    tokens = byte_bpe.encode_documents(documents, path)
    assert tokens.columns == ["doc_id", "text", "n_tokens", "ids", "ends"]
    tokens = tokens.withColumn("back", byte_bpe.decoded(F.col("ids"), F.col("ends"), path)).collect()
    assert len(tokens) == len(rows)
    for row in tokens:
        expected = reference.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.n_tokens == len(expected)
        sizes = [len(reference.decode_single_token_bytes(t)) for t in expected]
        assert np.frombuffer(row.ends, "<u4").tolist() == np.cumsum(sizes, dtype=int).tolist()
        assert bytes(row.back) == (row.text or "").encode()


def test_empty_table_gives_no_rows(spark, path):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(documents, path).count() == 0
    edits = edit_counts.masking_edits(F.col("text"))
    assert edit_counts.count_after_edits(documents, edits, path).count() == 0


def test_counts_after_edits_equal_encoding_the_edited_text(path, reference):
    rng = random.Random(5)
    words = byte_bpe.vocabulary(path)
    long = " ".join(made_up_texts(60, seed=3))
    for text in [t or "" for t in ODD] + made_up_texts(300, seed=2) + [long] * 40:
        kind = edit_counts.text_blocks(edit_counts.pa.array([text]))
        pieces, _, starts = byte_bpe.text_pieces(next(kind))
        sizes = np.array([len(words.pieces[p]) // 4 for p in pieces], int)
        leaves = np.arange(0, len(sizes), 2)
        chars = np.diff(starts[leaves], append=len(text)) if len(leaves) else np.zeros(1, int)
        nodes = edit_counts._tree(chars, np.add.reduceat(sizes, leaves) if len(leaves) else np.zeros(1, int))
        for _ in range(3):  # edits of an edited text use the tree that the earlier ones left
            places = sorted(rng.randrange(len(text) + 1) for _ in range(4))
            new = ["", "'s", " ", "abc 12", "\n\n", "'"]
            edits = [(places[0], places[1], rng.choice(new)), (places[2], places[3], rng.choice(new))]
            expected = text
            for start, stop, put in reversed(edits if places[2] >= places[1] else edits[:1]):
                expected = expected[:start] + put + expected[stop:]
            text, _ = edit_counts.apply_edits(text, nodes, edits, words)
            assert text == expected
            assert nodes[1, 1] == len(reference.encode_ordinary(text)) and nodes[0, 1] == len(text)


def test_masks_replace_personal_data_and_recount(spark, path, reference):
    # Addresses and numbers are made up for the test.
    text = "Write to jo.doe@example.org from 10.1.2.3, card 4111111111111111. " + "Other words follow here. " * 400
    rows = [(1, text), (2, "nothing to mask"), (3, None), (4, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r for r in edit_counts.count_after_edits(documents, edit_counts.masking_edits(F.col("text")), path).collect()}
    assert out[1].text.startswith("Write to [email] from [ip], card [card]. Other") and out[1].n_edits == 3
    assert out[1].n_tokens_before == len(reference.encode_ordinary(text))
    assert out[1].n_tokens == len(reference.encode_ordinary(out[1].text))
    assert 0 < out[1].n_encoded < 400
    assert (out[2].text, out[2].n_edits, out[2].n_encoded) == ("nothing to mask", 0, 0)
    assert out[3].text is None and out[3].n_tokens == 0 and out[4].text == ""

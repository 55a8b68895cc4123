import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pegwatch.llm import languages, near_duplicates, quality, repeats, vector_search

ODD = [(None, None), (900, None), (901, ""), (902, " \n "), (903, "one"), (904, "one"), (905, "a b c d"), (905, "a b c d"), (906, "x" * 5000)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies, near copies, shared passages and repeated words."""
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    passage = rng.choices(words, k=45)
    rows = []
    for i in range(120):
        own = rng.choices(words, k=rng.randrange(0, 160))
        if i % 4 == 1 and rows[-1]:
            own = list(rows[-1])
            if i % 8 == 1 and len(own) > 60:
                own[rng.randrange(len(own))] = "changed"
        if i % 7 == 0:
            own[10:10] = passage
        if i % 15 == 0:
            own += ["again"] * 50
        rows.append(own)
    return ODD + [(i, " \n"[i % 2].join(r)) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, k, "x") for k, t in texts], "doc_id long, text string, n_words long, key string")


def test_removed_passages_equal_a_plain_scan(documents, texts):
    out = sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in repeats.remove_repeats(documents).collect()), key=repr)
    first, expected = {}, []
    split = [(k, (t or "").encode().split()) for k, t in texts]
    for key, words in sorted(split, key=lambda r: (r[0] is not None, r[0])):
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i : i + 20]), (key, i))
    for key, words in split:
        gone = {i + j for i in range(len(words) - 19) if first[tuple(words[i : i + 20])] != (key, i) for j in range(20)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        expected.append((key, kept, len(words), len(gone)))
    assert out == sorted(expected, key=repr) and sum(r[3] for r in out) > 500


@pytest.mark.parametrize("block", [3, 1000])
def test_classes_and_links_equal_comparing_all_pairs(documents, texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    out = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents).collect()}
    words = {k: tuple((t or "").split()) for k, t in texts if k is not None and (t or "").split()}
    sets = {k: {w[i : i + 5] for i in range(max(1, len(w) - 4))} for k, w in words.items()}
    root, links = {k: k for k, _ in texts}, collections.defaultdict(set)
    pairs = [(a, b) for a in sorted(sets) for b in sorted(sets) if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for _ in range(6):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    for a, b in pairs:
        if words[a] != words[b]:
            links[a].add(words[b])
            links[b].add(words[a])
    assert links and {k: r.class_id for k, r in out.items()} == root
    assert all(r.n_links == len(links[k]) for k, r in out.items())
    kept = [r.doc_id for r in near_duplicates.keep_one_of_each(documents).collect()]
    assert sorted(kept, key=repr) == sorted(set(root.values()), key=repr)


def test_components_of_long_chains(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(500, 501), (503, 502), (501, 503), (7, 7)], "a long, b long")
    out = {r.node: r.root for r in near_duplicates.components(chain.union(other)).collect()}
    assert out == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(500, 504), 500)}


def test_features_equal_plain_rules(documents, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    symbols = documents.withColumn("text", F.concat("text", F.lit(" #a|b\n \nlast & line\nlast & line")))
    out = quality.judge_quality(symbols, path, group="key").collect()
    assert len(out) == len(texts)
    rows = collections.defaultdict(list)
    for row in out:
        rows[row.doc_id].append(row)
    for key, text in texts:
        text = "" if text is None else text + " #a|b\n \nlast & line\nlast & line"
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        for row in rows[key]:
            assert tuple(row[f] for f in quality.FEATURES) == expected
            assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row.base_failed and row.kept)


def test_best_vectors_equal_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 60)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")] * 8), (304, vectors[0][1]), (305, [0.5]), (None, [1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("embedding", vector_search.quantized(F.col("embedding")))
    out = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(frame, frame.where("vec_id % 30 = 0")).collect())
    whole = {i: np.floor(np.float32(v).astype(float) * 1024).astype(int) for i, v in vectors if i is not None and (i < 300 or i == 304)}
    whole[305] = np.array([512] + [0] * 7)
    expected = []
    for q in range(0, 300, 30):
        scores = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert out == expected
    assert vector_search.top_k(frame.where("vec_id < 0"), frame.where("vec_id = 0")).count() == 0


def test_held_out_languages_are_told(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    model = languages.fit_languages(documents.where(~held_out))
    right = documents.where(held_out).select((languages.predicted(F.col("text"), model)["language"] == F.col("lang")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.98
    few = documents.select(F.substring("text", 1, 12).alias("text")).where("text <> ''").limit(200).coalesce(1)
    told = few.select("text", languages.predicted(F.col("text"), model).alias("p"))
    together = {r.text: r.p for r in told.collect()}
    alone = {r.text: r.p for r in few.repartition(97).select("text", languages.predicted(F.col("text"), model).alias("p")).collect()}
    assert together.keys() == alone.keys()
    assert all(p.language == alone[t].language and abs(p.score - alone[t].score) < 1e-4 for t, p in together.items())
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 34",), ("Z" * 9,)], "text string")
    out = odd.select(languages.predicted(F.col("text"), model).alias("p")).collect()
    assert [r.p.language for r in out[:3]] == ["und"] * 3 and out[3].p.language != "und" and all(0 <= r.p.score <= 1 for r in out)


@pytest.mark.parametrize("crowd", [5, 200])
def test_forest_joins_similar_texts_but_not_those_that_share_a_footer(spark, crowd, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng = np.random.default_rng(3)
    footer = " ".join(f"f{i}" for i in range(60))
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 80)) + " " + footer for _ in range(1500)]
    for i in range(300):  # one or two words changed: some copies are just similar enough, others just not
        words = texts[i].split()
        for place in rng.integers(5, 135, 1 + i % 3):
            words[place] = "changed"
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(frame).collect()}
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    for i in range(300):
        linked = len(sets[i] & sets[1500 + i]) >= 0.8 * len(sets[i] | sets[1500 + i])
        assert out[i].n_links == out[1500 + i].n_links == linked and out[1500 + i].class_id == (i if linked else 1500 + i)
    signed = frame.select(F.col("doc_id").alias("node"), near_duplicates._signed(F.col("text"))["trees"].alias("trees"))
    groups = near_duplicates.components(near_duplicates.likely_links(signed, len(texts))).groupBy("root").count()
    assert groups.agg(F.max("count")).first()[0] <= 4


def test_language_training_takes_no_more_than_its_sample_from_one_key(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_PER_LANGUAGE", 4)
    trained = []
    monkeypatch.setattr(languages, "_machines", lambda rows, labels: trained.append(sorted(labels)) or languages.Machines(sorted(set(labels)), [], rows))
    rows = [(7, f"text number {'x' * i}", "en") for i in range(40)] + [(7, "ein Text", "de")] * 3 + [(None, "noch ein Text", "de")]
    languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert trained[0] == ["germanic"] * len(trained[1]) and trained[1] == ["de"] * 2 + ["en"] * 4

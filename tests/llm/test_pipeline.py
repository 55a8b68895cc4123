from pyspark.sql import functions as F

import corpus_pipeline


def test_wrong_languages_are_replaced_and_right_ones_stay(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    languages = sorted(r.lang for r in documents.select("lang").distinct().collect())
    # Deliberately wrong labels, made up for the test: each the next language's.
    following = F.create_map(*[F.lit(x) for pair in zip(languages, languages[1:] + languages[:1]) for x in pair])
    changed = F.col("doc_id") % 50 == 0
    docs = documents.withColumn("lang", F.when(changed, following[F.col("lang")]).otherwise(F.col("lang")))
    out = {r.doc_id: r.lang for r in corpus_pipeline.tell_languages(spark, docs, "").select("doc_id", "lang").collect()}
    right = {r.doc_id: r.lang for r in documents.select("doc_id", "lang").collect()}
    assert out.keys() == right.keys()
    assert sum(out[k] == right[k] for k in right if k % 50 == 0) >= 15
    assert sum(out[k] != right[k] for k in right if k % 50) <= 5


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !", None), (4, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.tell_languages(spark, docs, "").collect()) == [1, 4]


def test_different_texts_under_one_key_stay(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "x"), (5, long), (5, "another text of its own"), (2, long + " more"), (7, long), (5, long), (None, long), (6, None)]
    docs = spark.createDataFrame([(*r, None, None, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in out) == sorted([(1, "x"), (5, "another text of its own"), (2, long + " more"), (0, long), (6, "")])

"""The pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SECRET = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"  # made up for the test


def write_tables(spark, folder):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    item = prose(30)
    docs, labels = [], []
    for i in range(600):
        good = i % 5 != 0
        text = prose(rng.randint(60, 200))
        if not good:
            text = " ".join(w.upper() + "###" for w in text.split())
        docs.append([i, text, "en", f"s{i % 4}", len(text)])
        labels.append((i, int(good), 0))
    docs[1][1] = docs[2][1]
    docs[3][1] = docs[4][1] + " end"
    docs[6][1] += " " + item
    docs[7][1] += f' token = "{SECRET}"'
    docs += [[1000, None, None, None, None], [1001, "", "en", "s1", 0]]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, kinds).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {d[0]: d[1] for d in docs}, item


def test_stages_take_effect(spark, tmp_path):
    texts, item = write_tables(spark, str(tmp_path))
    out = corpus_pipeline.run(spark, str(tmp_path))
    left = {r["doc_id"]: r["text"] for r in out.where(F.col("text") != "").collect()}
    assert not any("###" in t for t in left.values())
    assert not {2, 4} & left.keys() or not {1, 3} & left.keys()
    assert all(item not in t and SECRET not in t for t in left.values())
    shared = [i for i in left if i not in (6, 7)]
    assert len(shared) > 300 and all(left[i] == texts[i] for i in shared)


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    """In every stage: nothing is lost, doubled or left in."""
    _, item = write_tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").where("doc_id % 5 != 0 and doc_id between 20 and 220")
    odd_id = F.when(F.col("doc_id") < 60, F.lit(None)).when(F.col("doc_id") < 100, F.lit(7)).otherwise(F.col("doc_id"))
    secret = F.when(F.col("doc_id") % 20 == 2, F.concat("text", F.lit(f' token = "{SECRET}"'))).otherwise(F.col("text"))
    leaked = F.when(F.col("doc_id") % 20 == 3, F.concat("text", F.lit(" " + item))).otherwise(F.col("text"))
    docs = docs.withColumn("text", secret).withColumn("text", leaked).withColumn("source", F.lit("s"))
    docs = docs.withColumn("doc_id", odd_id)
    repeated = docs.unionAll(docs.where("doc_id is null or doc_id < 110"))
    n, n_repeated = docs.count(), repeated.count()
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        found[name] = stage(spark, repeated, str(tmp_path)).collect()
    assert len(found["near duplicates"]) == n
    assert {r["text"] for r in found["near duplicates"]} == {r["text"] for r in docs.collect()}
    assert len(found["quality classifier"]) == n_repeated
    assert len(found["benchmark decontamination"]) == n_repeated
    assert not any(item in r["text"] for r in found["benchmark decontamination"])
    assert len(found["secret scan"]) == n_repeated
    assert not any(SECRET in r["text"] for r in found["secret scan"])
    size = lambda rows: sum(len(r["text"].split()) for r in rows)
    assert abs(size(found["source mix"]) - 1.5 * size(repeated.collect())) < 400

"""Documents filtered by id before their texts are shuffled."""

from bomlens.llm import frames


def test_no_wanted_document_is_lost_and_few_others_stay(spark):
    docs = spark.createDataFrame(
        [(i, f"text {i}", i % 7) for i in range(-500, 1500)] + [(3, "again", 0), (None, "none", 0)],
        "doc_id long, text string, bits int",
    )
    wanted = spark.createDataFrame([(i,) for i in range(-500, 1500, 10)] + [(3,), (3,), (None,)], "doc_id long")
    found = frames.near_ids(docs, wanted)
    assert found.columns == docs.columns
    rows = [tuple(r) for r in found.collect()]
    kept = {r[0] for r in rows}
    assert {i for i in range(-500, 1500, 10)} | {3} <= kept
    assert len(kept) < 220
    assert sorted(r[1] for r in rows if r[0] == 3) == ["again", "text 3"]


def test_many_ids_share_marks(spark, monkeypatch):
    monkeypatch.setattr(frames, "MARKS", 2)
    docs = spark.range(300).withColumnRenamed("id", "doc_id")
    kept = {r[0] for r in frames.near_ids(docs, docs.where("doc_id % 3 = 0")).collect()}
    assert set(range(0, 300, 3)) <= kept

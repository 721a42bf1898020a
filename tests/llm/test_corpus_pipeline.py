"""The stages one after another, over documents made up for the test."""

import random

import corpus_pipeline
from floorcast.session import new_work_dir


def test_stages(spark):
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice("red green blue one two three four five six".split()) + str(rng.randrange(9)) for _ in range(120))
    rows = [(i, text(), "en", f"s{i % 4}", 0) for i in range(400)]
    rows = [(i, t + " stupid" if i % 8 == 0 else t, *rest) for i, t, *rest in rows]  # an insult made up for the test
    rows += [(500 + i, rows[4 * i + 1][1], "en", None, None) for i in range(10)]
    rows += [(600, None, None, "s1", None), (601, "", "en", "s1", 0)]
    folder = new_work_dir(spark, "t")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 8 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        path = new_work_dir(spark, "t")
        stage(spark, docs, folder).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns
        docs = after
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    clean = {r[0] for r in rows if r[0] >= 400 or r[0] % 8}
    assert set(kept[0]) == clean
    assert set(kept[1]) == clean - {4 * i + 1 for i in range(10)} - {600}
    assert set(kept[2]) <= set(kept[1]) and len(kept[2]) > 300
    assert set(kept[3]) <= set(kept[2])
    result = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in result.collect()) == kept[3]
    assert result.where("not lossless").count() == 0

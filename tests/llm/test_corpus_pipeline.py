"""The pipeline's stages one after another, on documents and labels made up for the test."""

import random

import corpus_pipeline
from corpus_rows import frame, sentence


def test_stages_keep_clean_documents(spark, scratch):
    r = random.Random(6)
    rows = [(i, sentence(r, r.randint(30, 80)), "en", f"s{i % 3}", 0) for i in range(300)]
    rows = [(i, t.replace(" ", "%%% ") if i % 5 == 0 else t, *rest) for i, t, *rest in rows]
    passage, copied = sentence(r, 14), rows[7]
    rows += [(300, copied[1] + " more", *copied[2:]), (301, sentence(r, 40) + " " + passage, "en", "s1", 0)]
    folder = f"{scratch}/corpus"
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, folder)
        if number < 4:
            assert result.columns == docs.columns
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept.append({row.doc_id for row in docs.collect()})
    clean = {i for i in range(300) if i % 5}
    assert len(clean - kept[0]) <= 3 and len([i for i in kept[0] if i < 300 and i % 5 == 0]) <= 3
    assert kept[0] - kept[1] == {300}
    assert kept[1] - kept[2] == {301}
    assert docs.where("shard is null or slot is null").count() == 0

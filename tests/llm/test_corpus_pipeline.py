import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, documents, tmp_path):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("aeinrst", k=rng.randrange(2, 9))) for _ in range(n))

    item, passage = prose(30), prose(60)
    texts = [prose(150) for _ in range(40)]
    near = texts[0].split()
    near[70] = "changed"
    texts += [" ".join(near), texts[1], prose(40) + " " + item, prose(90) + passage, prose(90) + passage, "123 456", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert not kept.keys() & {40, 41, 42, 45, 46} and len(kept) >= 38
    assert sum(passage[:110] in text for text in kept.values()) <= 1
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]

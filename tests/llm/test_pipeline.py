"""The corpus pipeline: its result carries the order of the mixture."""

import os
import random

import corpus_pipeline


def test_final_rows_follow_target_shares(spark, scratch):
    # Made-up texts: source a has three times as many as source b, so its target share is about 0.63.
    rows = [(i, f"word{i} " * 700, "b" if i % 4 == 0 else "a") for i in range(400)]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for name, stage in corpus_pipeline.STAGES[-2:]:
        folder = os.path.join(scratch, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, "").repartition(5).write.parquet(folder)
        docs = spark.read.parquet(folder)
    found = docs.toPandas().sort_values("mix_position")
    assert found.mix_position.is_unique and sorted(found.doc_id) == list(range(400))
    per_block = 100_000 / (700 * 8)
    share = 3**0.5 / (1 + 3**0.5)
    for n in range(20, 240, 20):
        assert abs((found.source[:n] == "a").sum() - share * n) < 2 * per_block
    runs = (found.source != found.source.shift()).sum()
    assert runs < 40

"""The corpus pipeline, stage by stage, on the small bundled tables."""

import os

import corpus_pipeline


def test_stages_filter_and_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    start = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == start.dtypes, name
        assert 0 < after.count() <= docs.count()
        docs = corpus_pipeline.store(after, name)
    assert docs.count() < start.count()
    assert corpus_pipeline.run(spark, folder).count() == docs.count()

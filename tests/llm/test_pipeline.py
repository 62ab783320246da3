import os

import corpus_pipeline
from ethospark.llm.tables import read


def test_stages_keep_columns_and_clean_texts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = read(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        assert docs.columns == columns
        assert 0.7 * before < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == before


def test_one_text_of_each_class_stays(spark, docs_table):
    text = " ".join(f"w{i}" for i in range(60))
    docs = docs_table([(1, text), (1, text), (2, text + " end"), (3, None), (3, None), (None, "no key")])
    kept = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "no key"), (1, text)]
    assert kept.count() == 3 and kept.columns == docs.columns

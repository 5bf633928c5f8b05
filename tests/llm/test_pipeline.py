import corpus_pipeline
from tessera.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    whole = docs.count()
    counts = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, sf_dir).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS
        counts.append(docs.count())
    assert whole > counts[0] > counts[1] >= counts[2] > whole / 2


def test_whole_pipeline(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert rows and all(len(r["ids"]) == 4 * r["n_tokens"] for r in rows)


def test_odd_rows(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0

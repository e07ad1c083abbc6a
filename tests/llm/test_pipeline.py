"""The stages of the corpus pipeline together."""

import corpus_pipeline
from proofbox.llm import queries, toxicity


def test_each_stage_keeps_the_columns_and_what_it_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts, now = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, sf001)
        assert now.columns == docs.columns
        counts.append(now.count())
    assert docs.count() > counts[0] > counts[1] == counts[2] > counts[3] > 0.5 * docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, now, sf001)
    assert packed.select("doc_id").distinct().count() == counts[3]


def test_without_toxic_labels_all_documents_stay(spark, odd_docs, monkeypatch):
    model = toxicity.fit(spark.createDataFrame([(f"ordinary text {i}", 0) for i in range(40)], "text string, toxic int"))
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    assert corpus_pipeline.drop_toxic(spark, odd_docs, "").count() == odd_docs.count()


def test_rows_without_an_id_or_with_a_repeated_one_have_their_own_verdict(spark):
    good = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(None, good, "en"), (1, good, "en"), (1, "too short", "en")], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_poor(spark, docs, "")
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.text == good)
    assert corpus_pipeline.drop_near_duplicates(spark, kept, "").count() == 2

"""Each stage of the corpus pipeline on made-up documents."""

import pytest

import corpus_pipeline

PROSE = [f"the harbour was quiet on day {k} and ship number {k * 7} lay at the pier until the evening bell rang {k} times" for k in range(40)]


@pytest.fixture
def folder(spark, tmp_path):
    texts = PROSE + [f"{t} you grobnak snurfling" for t in PROSE]  # an invented insult marks the toxic half
    texts += [None, "", PROSE[3], "  ".join(PROSE[3].split(" ")), " ".join(PROSE[:9]), " ".join(PROSE[:9]) + " again"]
    question = "which of these seven lighthouses was built first on the northern cape"
    texts += [f"an exam asks {question} and more", "nothing to see here"]
    documents = [(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k >= 40)) for k in range(80) if k % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def dropped(stage, docs):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        return {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in kept.collect()}

    assert dropped(corpus_pipeline.drop_toxic, docs) == set(range(40, 80))
    # Equal but for white space; of two empty texts one stays.
    assert dropped(corpus_pipeline.drop_copies, docs) == {81, 82, 83}
    assert dropped(corpus_pipeline.drop_near_copies, docs.where("doc_id >= 80")) == {83, 85}
    assert dropped(corpus_pipeline.drop_contaminated, docs) == {86}
    rows = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert {r.doc_id: r.text for r in rows} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)


def test_all_stages_in_order(spark, folder):
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {*range(40), 80, 84, 87}

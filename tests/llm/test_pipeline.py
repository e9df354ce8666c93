"""The corpus pipeline on a few documents, with a planted case for every stage. All texts are made up."""

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = np.array("river stone water walk under bright small garden often because door window letter morning table".split())


def sentences(random, count=40):
    return " ".join(random.choice(WORDS, count))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    random = np.random.default_rng(1)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = "what is the weight of a heavy grey elephant that stands in the old zoo of the northern town"
    texts = {i: sentences(random) for i in range(60)}
    texts |= {i: sentences(random) + " scum vermin" for i in range(60, 100)}  # the last ten are not labelled
    texts |= {200: texts[5], 201: sentences(random) + " " + item + " " + sentences(random),
              202: sentences(random) + " write to jo@example.org", 203: None, 204: "", 205: texts[6]}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    rows += [rows[7], rows[7], (None, sentences(random), None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 60)) for i in range(90)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_every_stage_takes_effect_and_clean_documents_stay(spark, corpus):
    folder, texts = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = [row["doc_id"] for row in rows]
    assert len(ids) == len(set(ids))
    assert set(ids) == {*range(60), 202, 203, None}  # toxic, repeated and contaminated documents are gone
    assert all(row["round_trip"] for row in rows)


def test_stages_return_documents_and_mask_addresses(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus[0])
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    text = docs.where("doc_id = 202").first()["text"]
    assert text.endswith("write to [EMAIL]")


def test_no_documents(spark, corpus):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus[0]).count() == 0

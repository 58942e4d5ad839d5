"""The corpus pipeline over a small data set and over odd rows."""

import os
import random

import pytest

import corpus_pipeline
from niaga.llm.common import DOCUMENT_COLUMNS

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        counts.append(docs.count())
        assert stage is corpus_pipeline.token_ids or docs.columns == DOCUMENT_COLUMNS
    assert counts[0] > counts[1] == counts[2] > counts[3] < counts[4] == counts[5]
    assert docs.where("not is_exact").isEmpty()


def test_odd_documents_pass_every_stage(spark, data_root, odd_documents, no_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_documents, f"{data_root}/sf0.001").count() > 0 or stage is corpus_pipeline.good_documents
        assert stage(spark, no_documents, f"{data_root}/sf0.001").count() == 0


def test_different_texts_stay_whatever_their_ids(spark, documents):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(200)) for _ in range(12)]
    ids = [None] * 6 + [1, 1, 1, 2, 2, 3]
    docs = documents([*zip(ids, texts), (None, texts[0]), (4, texts[6]), (None, texts[11] + " end")])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert len(kept) == 12 and {r.text[:100] for r in kept} == {t[:100] for t in texts}

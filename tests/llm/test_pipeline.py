"""The corpus pipeline over a small folder of made-up tables."""

import os
import tempfile

import pytest

import corpus_pipeline
from odd import no_documents, odd_documents


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_every_stage_takes_what_the_one_before_kept(spark, make):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = tempfile.mkdtemp(prefix="orderstar-test-")
    docs = make(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == make(spark).columns, name
    packed = corpus_pipeline.run(spark, folder)
    assert (packed.count() > 0) == (make is odd_documents)

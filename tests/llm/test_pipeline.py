"""The corpus pipeline on stored documents: what each stage keeps."""

import corpus_pipeline
from conftest import data_dir


def test_stages_keep_the_columns_and_drop_copies(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).cache()
    assert result.columns == [*docs.columns, "token_ids"] and 0 < result.count()
    assert result.join(docs, "doc_id", "left_anti").count() == 0
    # A text occurs more than once only where a small source is repeated, under the same id.
    assert result.where("n_chars > 200").groupBy("text").agg({"doc_id": "min"}).count() == result.where("n_chars > 200").select("text", "doc_id").distinct().count()
    assert result.where("n_chars != length(text)").count() == 0

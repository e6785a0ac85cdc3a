"""The corpus pipeline over the small copy of the tables with nulls and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_the_last_packs_what_is_left(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    left = packed.select("doc_id").distinct()
    assert 0.5 * documents.count() < left.count() < documents.count()
    assert left.join(documents, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0

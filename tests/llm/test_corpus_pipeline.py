"""The whole text pipeline on a small corpus with missing and repeated rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.session import scratch_dir


def test_pipeline_on_odd_rows(spark, odd):
    root = scratch_dir(spark, "tables")
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    extra = spark.createDataFrame([(None, None), (-1, ""), (-2, None), (-3, "only one word " * 3000)], "doc_id long, text string")
    rows = documents.unionByName(documents.limit(50)).unionByName(extra, allowMissingColumns=True)
    rows.write.parquet(f"{root}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    kept = corpus_pipeline.run(spark, root)
    found = kept.groupBy("doc_id").count().collect()
    assert {-1, -2, -3, None} <= {r.doc_id for r in found}
    assert len(found) > 0.5 * documents.count()
    assert kept.where("doc_id = -3").select(F.size("piece_ids")).first()[0] == kept.where("doc_id = -3").first().n_pieces > 3000


def test_pipeline_on_empty_documents(spark, odd):
    root = scratch_dir(spark, "tables")
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0

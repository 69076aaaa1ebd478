import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct()
    assert packed.groupBy("doc_id", "piece").count().where("count > 1").count() == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # The first text of each group of copies stands for it.
    clean = docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").where(F.size(F.split("text", r"\s+")) > 60)
    texts = docs.join(kept, "doc_id").select("text").distinct()
    assert clean.join(texts, "text", "left_anti").count() < 0.03 * clean.count()
    junk = docs.join(labels.where("quality = 0"), "doc_id")
    assert junk.join(kept, "doc_id").count() < 0.05 * junk.count()

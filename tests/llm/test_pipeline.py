import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, data_root, tmp_path):
    # Made-up odd rows beside the real ones: nulls, repeats and clashing column names.
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = docs.limit(3).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    passage = " ".join(f"passage{i}" for i in range(60))
    planted = docs.limit(2).withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.concat_ws(
        " ", F.transform(F.sequence(F.lit(1), F.lit(200)), lambda i: F.concat(F.lit("own"), "doc_id", F.lit("of"), i)),
        F.lit(passage))})
    table = (docs.union(docs.limit(5)).union(odd).union(planted)
             .withColumn("n_words", F.lit("own")).withColumn("key_id", F.lit(1)).withColumn("ids", F.lit(2)))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    docs, counts = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, str(tmp_path))
        assert after.dtypes == docs.dtypes
        after.write.parquet(f"{tmp_path}/stage{i}")
        docs = spark.read.parquet(f"{tmp_path}/stage{i}")
        counts.append(docs.count())
    assert table.count() > counts[0] > counts[1] == counts[2] >= counts[3] > 0
    assert docs.where(F.col("text").contains("passage7")).count() == 0
    assert docs.where("text is not null and n_chars != length(text)").count() == 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert encoded.where("not round_trip").count() == 0 and encoded.count() == counts[3]

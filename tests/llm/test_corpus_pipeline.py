"""The stages on given and on odd documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, data_root):
    docs = given = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    left = [given.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == given.columns and docs.dtypes == given.dtypes, name
        assert docs.where("n_chars != length(text)").count() == 0
        left.append(docs.count())
    assert left[0] > left[1] > left[2] == left[3]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert encoded.count() == left[4] and encoded.where(F.size("piece_ids") < 1).count() == 0


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_columns_named_like_those_of_the_operators_stay(spark, data_root):
    names = ["secrets", "quality", "mix", "copy"]
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("*", *(F.concat(F.lit(n), "doc_id").alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert done.columns == docs.columns, name
        assert 0 < done.where(" AND ".join(f"{n} = concat('{n}', doc_id)" for n in names)).count() == done.count()
        docs = done
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()

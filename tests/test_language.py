"""Language identification: held-out accuracy on the labelled clips."""

from pyspark.sql import functions as F

from corpusmill.operators import language
from corpusmill.sources.tables import Tables


def test_held_out_accuracy(spark, sf01):
    labelled = language.training_rows(Tables(spark, sf01).clips)
    fold = F.abs(F.xxhash64("transcript")) % 5
    train = labelled.where(fold != 0)
    test = labelled.where(fold == 0).withColumn("k", F.xxhash64("transcript", "language"))
    pred = language.detect(test.withColumnRenamed("language", "truth"), language.fit(train), ["k"])
    joined = pred.join(test.select("k", F.col("language").alias("truth")), "k").where(F.col("truth").isin("cy", "en"))
    acc = joined.agg(F.avg((F.col("language") == F.col("truth")).cast("double"))).first()[0]
    assert acc > 0.85


def test_every_clip_labelled(spark, odd):
    clips = Tables(spark, odd).clips
    out = language.detect_language(clips)
    keys = clips.select("audio_source_id", "model_name", "clip_seq").distinct().count()
    assert out.count() == keys
    assert out.where(F.col("language_probability").isNull() | (F.col("language_probability") > 1.0)).count() == 0

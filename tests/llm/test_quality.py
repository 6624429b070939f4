from pyspark.sql import functions as F

from rivulet.llm.common import table
from rivulet.llm.quality import document_quality, keep_good, terms


def test_held_out_labels_are_predicted(spark, sf001):
    got = document_quality(spark, sf001)
    assert got.count() == table(spark, sf001, "documents").count()
    seen = got.join(table(spark, sf001, "labels"), "doc_id").where("held_out").select("quality", "predicted", "score").collect()
    assert all(0 <= r["score"] <= 1 for r in seen)
    assert sum(r["quality"] == r["predicted"] for r in seen) >= 0.93 * len(seen)


def test_long_text_is_read_whole():
    calm = "a plain sentence of words. " * 60000
    assert abs(terms(calm) - terms(calm + "!!XX " * 60000)).max() > 0.1


def test_odd_rows(spark, sf0001):
    labels = table(spark, sf0001, "labels")
    docs = table(spark, sf0001, "documents").withColumn("score", F.lit("clash")).withColumn("_label", F.lit(1))
    odd = spark.createDataFrame([(None, None, None), (1, "", "x"), (1, "", "x")], "doc_id bigint, text string, lang string")
    mixed = docs.unionByName(odd, allowMissingColumns=True)
    kept = keep_good(mixed, labels.unionByName(labels.limit(3)).unionByName(labels.limit(1).withColumn("quality", F.lit(None).cast("int"))))
    assert kept.columns == mixed.columns and 0 < kept.count() < mixed.count()
    assert keep_good(docs.limit(0), labels).count() == 0
    assert keep_good(docs, labels.limit(0)).count() == docs.count()

"""The bitmap of keys passes every listed key and few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.llm.slots import slot_filter


def test_no_listed_key_is_missed(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, NULL, id) AS id", "cast(id AS string) AS name")
    listed = rows.where("id % 10 = 0 OR id IS NULL")
    found = rows.where(slot_filter(listed.select("id", "name"))(F.col("id"), F.col("name")))
    assert found.join(listed, "name", "left_semi").count() == listed.count()
    assert found.count() < listed.count() + 100
    assert rows.where(slot_filter(listed.limit(0))(F.col("id"), F.col("name"))).count() == 0

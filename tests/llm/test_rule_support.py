"""How many bad pages a URL rule needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm.url_rules import mine_rules


def test_ten_bad_pages_are_enough_among_many(spark):
    kinds = F.when(F.col("id") < 10, "host=ten").when(F.col("id") < 19, "host=nine").otherwise("host=good")
    pages = spark.range(3000).select(F.array(kinds).alias("tokens"), (F.col("id") < 19).alias("bad"))
    assert [r.antecedent for r in mine_rules(pages).collect()] == [["host=ten"]]

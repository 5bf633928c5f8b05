from pyspark.sql import functions as F

from tessera.operators import joins


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # Made-up facts: key 1 holds most rows.
    fact = spark.range(2000).select(F.col("id").alias("row"), F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id") % 7).alias("k"))
    dim = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    want = sorted(tuple(r) for r in fact.join(dim, "k").collect())
    f, d = joins.salt_fact(fact, ["row"], buckets=8), joins.replicate_dim(dim, buckets=8)
    got = sorted(tuple(r) for r in f.join(d, ["k", joins.SALT]).drop(joins.SALT).select("k", "row", "v").collect())
    assert got == want
    salts = f.where("k = 1").groupBy(joins.SALT).count().collect()
    assert len(salts) == 8

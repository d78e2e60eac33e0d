from pyspark.sql import functions as F

from bazaar.session import checkpointed


def test_few_rows_dont_stay_spread_over_many_partitions(spark):
    rows = spark.range(50).repartition(60).withColumn("text", F.when(F.col("id") > 3, F.lit("é\n")))
    kept = checkpointed(rows.union(rows))
    assert kept.rdd.getNumPartitions() <= 15
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, rows.union(rows).collect()), key=str)

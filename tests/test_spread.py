"""Dealing out the rows of tables whose files are single row groups."""

from pyspark.sql import functions as F

from termforge.session import spread


def test_rows_of_one_row_group_go_to_many_tasks(spark, tmp_path):
    path = str(tmp_path / "lines.parquet")
    lines = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("line"))
    lines.coalesce(1).write.parquet(path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        table = spark.read.parquet(path)
        assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        shares = spread(table, "id").groupBy(F.spark_partition_id()).count()
        assert shares.agg(F.max("count")).first()[0] < 20_000 / 4
        assert shares.agg(F.sum("count")).first()[0] == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)

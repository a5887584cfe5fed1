"""Settings that hold for some writes only."""

from adresko.session import rows_at_once


def test_few_rows_at_once(spark, scratch_dir):
    spark.range(100).coalesce(1).write.parquet(f"{scratch_dir}/in")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with rows_at_once(spark, 8):
        sizes = spark.read.parquet(f"{scratch_dir}/in").mapInArrow(lambda batches: (b for b in batches if b.num_rows > 8), "id long").count()
    assert sizes == 0
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before

"""Jobs write the records they can't decode to a rejects table."""

from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.jobs.rejected import write_rejects
from rowtide.plans.capture import ShopCapture


def test_rejects_of_several_tables(spark, scratch):
    # Made-up records, two of them deliberately corrupted.
    rows = [(1, "shop.customers", "c", '{"id":1}', '{"id":1,"first_name":5}'),
            (2, "shop.products", "c", '{"id":2}', '{"id":2,"name":"a"'),
            (3, "shop.products", "u", '{"id":3}', '{"id":3,"name":"b"}')]
    log = spark.createDataFrame(rows, "seq bigint, source_table string, op string, key string, after string") \
        .withColumn("source_ts", F.current_timestamp()).withColumn("captured_at", F.current_timestamp())
    write_rejects(ShopCapture(log, {}), f"{scratch}/rejects", schemas.CUSTOMERS, schemas.PRODUCTS)
    assert {r["seq"] for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {1, 2}

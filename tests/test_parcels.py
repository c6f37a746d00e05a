"""The parcel feed in several files, in any order, with a stop in between."""

import pytest
from conftest import assert_matches_sql, folder

from pyspark.sql import functions as F
from retail_spark.sources.tables import read_table
from retail_spark.streaming import parcels


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_order_and_restarts_make_no_difference(spark, tmp_path, seed):
    scans = read_table(spark, folder("odd"), "delivery_scans")
    dealt = scans.withColumn("part", F.pmod(F.xxhash64("order_id", "scanned_at", F.lit(seed)), F.lit(4)))
    target, run = f"{tmp_path}/delivery_scans.parquet", f"{tmp_path}/run"
    for parts in ([0, 1], [2, 3, 0]):  # the first part is delivered twice
        for part in parts:
            dealt.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(target)
        found = parcels.stream_parcel_status(spark, str(tmp_path), run=run, max_files_per_trigger=1)
        assert 0 < found.count() <= scans.select("order_id").distinct().count()
    assert_matches_sql(found, folder("odd"), parcels.STREAM_PARCEL_STATUS_SQL)

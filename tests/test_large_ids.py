"""Ids that a floating-point number cannot hold pass the streams unchanged."""

import glob

from clickguard.streaming import detection

SCHEMA = "attempt_id long, account_id string, ts_ms long, amount double"


def test_payment_stream_keeps_large_ids(spark, tmp_path):
    big = (1 << 53) + 1
    day = 86_400_000
    # made up for the test: a small and a large attempt, then attempts that move the watermark on
    waves = [[(big, "a", 1000, 0.5), (big + 2, "a", 3000, 900.0)],
             [(1, "later", 10 * day, 5.0)], [(2, "later", 20 * day, 5.0)]]
    for wave in waves:
        spark.createDataFrame(wave, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        attempts = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in")
        query = detection.start_small_then_large(attempts, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert query.awaitTermination(120)
    assert glob.glob(f"{tmp_path}/out/alerts/*/*.parquet")
    found = spark.read.parquet(f"{tmp_path}/out/alerts").select("attempt_id", "small_attempt_id").collect()
    assert [tuple(r) for r in found] == [(big + 2, big)]

from gatewatch.session import scale_settings


def test_partition_counts_follow_input_size():
    small = scale_settings(100 << 20, 8)
    big = scale_settings(100 << 40, 16000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

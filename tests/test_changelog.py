from gatewatch import settings
from gatewatch.streaming.changelog import Changelog


def test_latest_value_per_key_after_a_replay(spark):
    log = Changelog(settings.run_dir(spark, "changelog"))
    for i, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)]]):
        log.write_batch(spark.createDataFrame(rows, "k string, v long"), i)
    log.write_batch(spark.createDataFrame([("a", 3)], "k string, v long"), 1)
    assert sorted(tuple(r) for r in log.latest(spark, ["k"]).collect()) == [("a", 3), ("b", 1), ("c", 5)]

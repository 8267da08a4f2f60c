import gzip

from gatewatch.sources.files import log_file_lines, read_log_folder
from gatewatch.sources.ranges import ip_range_table, read_range_file


def test_folder_lines_are_numbered_per_file(spark, tmp_path):
    # Made-up archive files: CR line ends, a blank line, a file without a final line end.
    (tmp_path / "a.log").write_bytes(b"l1\r\nl2\r\n\r\nl4\r\n")
    (tmp_path / "b.log").write_bytes(b"x1\nx2")
    rows = log_file_lines(read_log_folder(spark, str(tmp_path))).collect()
    got = sorted((r.file.rsplit("/", 1)[-1], r.line_no, r.line) for r in rows)
    assert got == [("a.log", 1, "l1"), ("a.log", 2, "l2"), ("a.log", 4, "l4"), ("b.log", 1, "x1"), ("b.log", 2, "x2")]


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    # Made-up archives: one plain file that is read in many splits, and one compressed file.
    lines = [f"{i} {'x' * (i % 50)}" for i in range(1, 5001)]
    (tmp_path / "a.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress("\n".join(lines[:700]).encode()))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in saved:
            spark.conf.set(k, "10k")
        table = read_log_folder(spark, str(tmp_path))
        rows = table.collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(rows) == 5700
    assert all(r.value.split(" ")[0] == str(r.line_no) for r in rows)


def test_range_file_keeps_file_order(spark, tmp_path):
    path = tmp_path / "ranges.txt"
    path.write_text("# header\n10 20 中国 * 广东\n\n15 30 美国 * *\r\n", encoding="utf-8")
    rows = ip_range_table(read_range_file(spark, str(path))).orderBy("priority").collect()
    assert [(r.priority, r.begin, r.end, r.location) for r in rows] == [(2, 10, 20, "广东"), (4, 15, 30, "美国")]


def test_kafka_source_options():
    from gatewatch.sources.kafka import kafka_options

    opts = kafka_options("broker:9092", "weblog", from_start=False, max_per_trigger=1000, min_partitions=64)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "weblog", "startingOffsets": "latest",
                    "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000", "minPartitions": "64"}
    assert kafka_options("b", "t")["startingOffsets"] == "earliest"


def test_starting_offsets_from_a_table(spark):
    from gatewatch.sources.kafka import starting_offsets_json

    offsets = spark.createDataFrame([("weblog", 0, 5), ("weblog", 1, 17)], "topic string, partition int, start_offset long")
    assert starting_offsets_json(offsets) == '{"weblog": {"0": 5, "1": 17}}'

import random

from gatewatch.operators import geo
from gatewatch.sources.ranges import ip_range_table

# A made-up range file: nested and overlapping ranges, a four-token line that is dropped,
# a header, a blank line, a dotted address, begin after end and a tab-separated line.
RANGE_LINES = [
    "# begin end country carrier province [city]",
    "167772160 167772415 中国 * 广东",
    "167772160 167772671 中国 * 北京",
    "134744064 134744319 美国 * *",
    "16777216 16777471 * * *",
    "16777472 16777727 中国 * *",
    "1 2 中国 x",
    "",
    "1.0.0.0 1.0.0.255 中国 * 上海",
    "300 200 中国 * 上海",
    "5\t6\t中国\t*\t上海",
    "16777216  16777471 中国 * 浙江",
]


def _ranges(spark, lines):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_no long, value string")
    return ip_range_table(df)


def test_range_file_parsing(spark):
    rows = {r.priority: r for r in _ranges(spark, RANGE_LINES).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6]
    assert (rows[2].location, rows[2].is_foreign) == ("广东", False)
    assert (rows[4].location, rows[4].is_foreign) == ("美国", True)
    assert (rows[5].location, rows[5].is_foreign) == ("unknown_country", True)
    assert (rows[6].location, rows[6].is_foreign) == ("unknown_proc", False)


def test_first_range_wins_and_unmatched_is_unknown(spark):
    ips = ["10.0.0.1", "10.0.0.255", "10.0.1.0", "8.8.8.8", "200.1.1.1", "1.0.0.1", "1.0.1.1", "unknown", "::1"]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    got = {r.ip: (r.location, r.priority) for r in geo.locate_ips(df, _ranges(spark, RANGE_LINES)).collect()}
    assert got == {"10.0.0.1": ("广东", 2), "10.0.0.255": ("广东", 2), "10.0.1.0": ("北京", 3),
                   "8.8.8.8": ("美国", 4), "200.1.1.1": ("unknown", None), "1.0.0.1": ("unknown_country", 5),
                   "1.0.1.1": ("unknown_proc", 6), "unknown": ("unknown", None), "::1": ("unknown", None)}


def test_matches_brute_force_first_match(spark):
    rnd = random.Random(7)
    lines = []
    for _ in range(300):
        b = rnd.randrange(0, 1 << 32)
        e = min((1 << 32) - 1, b + rnd.choice([0, 1, 255, 65535, 1 << 20, 1 << 26]))
        lines.append(f"{b} {e} C{rnd.randrange(5)} * *")
    lines.append("0 2147483647 * * *")
    ranges = [(i + 1, *map(int, v.split()[:2]), v.split()[2]) for i, v in enumerate(lines)]
    probes = [rnd.randrange(0, 1 << 32) for _ in range(2000)] + [r[1] for r in ranges] + [r[2] for r in ranges]
    expect = {}
    for p in probes:
        hit = next((r for r in ranges if r[1] <= p <= r[2]), None)
        expect[p] = hit[0] if hit else None
    ips = [(".".join(str((p >> s) & 255) for s in (24, 16, 8, 0)),) for p in set(probes)]
    got = geo.locate_ips(spark.createDataFrame(ips, "ip string"), _ranges(spark, lines)).collect()
    assert len(got) == len(set(probes))
    assert {r.ip_num: r.priority for r in got} == expect


def test_lookup_is_a_hash_join(spark):
    df = spark.createDataFrame([("10.0.0.1",)], "ip string")
    plan = geo.locate_ips(df, _ranges(spark, RANGE_LINES))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_segments_are_disjoint(spark):
    segs = geo.resolve_segments(_ranges(spark, RANGE_LINES)).orderBy("seg_begin").collect()
    for a, b in zip(segs, segs[1:]):
        assert a.seg_end < b.seg_begin
    assert all(s.seg_begin <= s.seg_end for s in segs)


def test_prefix_blocks_tile_each_range_exactly(spark):
    rnd = random.Random(11)
    pairs = [(0, 4294967295), (0, 0), (5, 5), (1, 2), (167772160, 167772671), (3, 4294967294)]
    for _ in range(200):
        b = rnd.randrange(0, 1 << 32)
        pairs.append((b, min((1 << 32) - 1, b + rnd.randrange(0, 1 << rnd.randrange(1, 33)))))
    df = spark.createDataFrame(pairs, "b long, e long")
    rows = df.select("b", "e", geo.prefix_blocks(df["b"], df["e"]).alias("blocks")).collect()
    for r in rows:
        spans = sorted((blk.prefix << blk.level, ((blk.prefix + 1) << blk.level) - 1) for blk in r.blocks)
        assert len(spans) <= 62
        assert spans[0][0] == r.b and spans[-1][1] == r.e
        assert all(a[1] + 1 == c[0] for a, c in zip(spans, spans[1:]))


def test_address_space_edges(spark):
    # Made-up ranges: the last address alone, the whole space, and a line beyond IPv4 (dropped).
    lines = ["4294967295 4294967295 美国 * *", "0 4294967295 中国 * 上海", "4294967296 4294967296 中国 * 北京"]
    ranges = _ranges(spark, lines)
    assert [r.priority for r in ranges.collect()] == [1, 2]
    ips = spark.createDataFrame([("255.255.255.255",), ("0.0.0.0",), ("255.255.255.254",)], "ip string")
    got = {r.ip: (r.location, r.priority) for r in geo.locate_ips(ips, ranges).collect()}
    assert got == {"255.255.255.255": ("美国", 1), "0.0.0.0": ("上海", 2), "255.255.255.254": ("上海", 2)}

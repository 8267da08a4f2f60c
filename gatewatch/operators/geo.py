"""Locating client addresses in the IP range file.

Ranges overlap and the first line holding an address wins. Rather than join every address with
every candidate range and keep the best, the ranges are first resolved into disjoint segments,
each carrying its winning range. Then every address matches at most one segment, the lookup is a
plain equi-join on an address bucket plus a ``between`` check (a hash join, never a nested loop),
and it works unchanged as a stream-static join.

Size bound: segments are disjoint, so exploding them into 2^BUCKET_BITS-wide buckets yields at
most (segments + 2^(32 - BUCKET_BITS)) rows, whatever the nesting; segments number at most twice
the ranges plus the block boundaries. The lookup table is broadcast only when that bound is under
``max_broadcast_rows``; otherwise the join shuffles on the bucket and AQE splits skewed buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewatch.functions.ip import ip_to_number

BUCKET_BITS = 16
# Segments never cross a block boundary, so the boundary sweep runs in parallel per block.
BLOCK_BITS = 24
IPV4_END = 1 << 32
UNKNOWN = "unknown"


def _buckets(lo, hi, bits: int = BUCKET_BITS):
    return F.explode(F.sequence(F.shiftright(lo, bits), F.shiftright(hi, bits)))


def prefix_blocks(begin, end):
    """Array of (level, prefix) structs: the aligned power-of-two blocks that exactly tile
    [begin, end], at most two per level (62 in all).

    At level k the aligned blocks inside the range are x in [lo, hi]; those whose parent block
    (level k + 1) is also inside are covered there, so only the edge blocks remain.
    """
    def inner(k):
        size = F.call_function("shiftleft", F.lit(1).cast("long"), k)
        lo = F.floor((begin + size - 1) / size).cast("long")
        hi = (F.floor((end + 1) / size) - 1).cast("long")
        psize = F.call_function("shiftleft", F.lit(1).cast("long"), k + 1)
        plo = F.floor((begin + psize - 1) / psize).cast("long")
        phi = (F.floor((end + 1) / psize) - 1).cast("long")
        covered_lo, covered_hi = plo * 2, phi * 2 + 1
        left = F.when((lo <= hi) & ((plo > phi) | (lo < covered_lo)), lo)
        right = F.when((lo <= hi) & (hi != lo) & ((plo > phi) | (hi > covered_hi)), hi)
        return F.array(F.struct(k.alias("level"), left.alias("prefix")),
                       F.struct(k.alias("level"), right.alias("prefix")))

    per_level = F.transform(F.sequence(F.lit(0), F.lit(32)), inner)
    return F.filter(F.flatten(per_level), lambda b: b["prefix"].isNotNull())


def _probes(point):
    """Array of (level, prefix) for the 33 aligned blocks holding ``point``."""
    return F.transform(F.sequence(F.lit(0), F.lit(32)),
                       lambda k: F.struct(k.alias("level"),
                                          F.call_function("shiftright", point, k).alias("prefix")))


def resolve_segments(ranges: DataFrame) -> DataFrame:
    """Disjoint [seg_begin, seg_end] segments with the winning (least priority) range of each.

    Boundary points are every begin, every end + 1 and every block start; consecutive points
    delimit segments, found with ``lead`` per block. A segment lies wholly inside or outside each
    range, so its winner is the least-priority range holding its first address. That lookup is an
    equi-join on (level, prefix): each range is tiled by at most 62 aligned blocks and each segment
    start probes its 33 enclosing blocks, so both sides grow linearly with the range file however
    wide or nested the ranges are.
    """
    spark = ranges.sparkSession
    block_starts = spark.range(0, (IPV4_END >> BLOCK_BITS) + 1).select(
        F.shiftleft(F.col("id"), BLOCK_BITS).alias("p"))
    points = (ranges.select(F.col("begin").alias("p"))
              .unionByName(ranges.select((F.col("end") + 1).alias("p")))
              .unionByName(block_starts)
              .distinct()
              .withColumn("block", F.shiftright("p", BLOCK_BITS)))
    nxt = F.lead("p").over(Window.partitionBy("block").orderBy("p"))
    next_block = F.shiftleft(F.col("block") + 1, BLOCK_BITS)
    segs = points.select(F.col("p").alias("seg_begin"),
                         (F.coalesce(nxt, next_block) - 1).alias("seg_end")).filter(
        F.col("seg_begin") < IPV4_END)
    probes = segs.select("seg_begin", "seg_end", F.explode(_probes(F.col("seg_begin"))).alias("b")).select(
        "seg_begin", "seg_end", "b.level", "b.prefix")
    tiles = ranges.select("priority", "location", "is_foreign",
                          F.explode(prefix_blocks(F.col("begin"), F.col("end"))).alias("b")).select(
        "priority", "location", "is_foreign", "b.level", "b.prefix")
    hits = probes.join(tiles, ["level", "prefix"])
    best = hits.groupBy("seg_begin", "seg_end").agg(
        F.min_by(F.struct("priority", "location", "is_foreign"), F.col("priority")).alias("w"))
    return best.select("seg_begin", "seg_end", "w.priority", "w.location", "w.is_foreign")


def segment_lookup_table(segments: DataFrame) -> DataFrame:
    """Segments keyed by address bucket (a segment spanning several buckets appears in each)."""
    return segments.select("*", _buckets(F.col("seg_begin"), F.col("seg_end")).alias("bucket"))


def lookup_rows_bound(n_ranges: int) -> int:
    """Upper bound on rows of the bucketed lookup table for ``n_ranges`` ranges."""
    segments = 2 * n_ranges + (IPV4_END >> BLOCK_BITS) + 1
    return segments + (IPV4_END >> BUCKET_BITS)


def locate(df: DataFrame, lookup: DataFrame, ip_num_col: str = "ip_num", broadcast: bool = True) -> DataFrame:
    """Left-join each row with the one segment holding its address (null when none).

    Adds ``priority``, ``location`` ('unknown' when unmatched) and ``is_foreign``. Never adds rows.
    """
    right = lookup.select(F.col("bucket").alias("_bucket"), "seg_begin", "seg_end", "priority",
                          F.col("location").alias("_location"), "is_foreign")
    if broadcast:
        right = F.broadcast(right)
    keyed = df.withColumn("_bucket", F.shiftright(F.col(ip_num_col), BUCKET_BITS))
    cond = ((keyed["_bucket"] == right["_bucket"])
            & (keyed[ip_num_col] >= right["seg_begin"]) & (keyed[ip_num_col] <= right["seg_end"]))
    joined = keyed.join(right, cond, "left")
    return joined.select(*df.columns, "priority",
                         F.coalesce(F.col("_location"), F.lit(UNKNOWN)).alias("location"), "is_foreign")


def prepare_lookup(ranges: DataFrame, max_broadcast_rows: int = 2_000_000) -> tuple[DataFrame, bool]:
    """Resolved, bucketed lookup table, and whether its proven size allows a broadcast.

    The range count is one cheap aggregate over the range file; the bound follows from it. The
    table is written to the shared folder once, so joins (including every micro-batch of a
    stream-static join) read it instead of resolving the ranges again.
    """
    from gatewatch import settings

    n_ranges = ranges.count()
    lookup = settings.materialize(segment_lookup_table(resolve_segments(ranges)))
    return lookup, lookup_rows_bound(n_ranges) <= max_broadcast_rows


def locate_ips(ips: DataFrame, ranges: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Location of each distinct address text: first range in file order holding it, or unknown."""
    lookup, small = prepare_lookup(ranges, max_broadcast_rows)
    numbered = ips.select("ip").distinct().withColumn("ip_num", ip_to_number(F.col("ip")))
    return locate(numbered, lookup, broadcast=small).select("ip", "ip_num", "priority", "location", "is_foreign")


def located_requests(requests: DataFrame, ranges: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Requests with the location of their address.

    Addresses repeat across requests, so each distinct address is located once and joined back
    on the address text; AQE broadcasts the located addresses when they turn out small and
    otherwise runs a shuffle join with skew splitting for hot addresses.
    """
    located = locate_ips(requests.select("ip"), ranges, max_broadcast_rows)
    return requests.join(located.select("ip", "location", "is_foreign"), "ip", "left")


def locate_rows(df: DataFrame, ranges: DataFrame, ip_col: str = "ip", max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """``df`` with the location of its address column, joined directly through the lookup.

    For already-aggregated rows (per minute or day and address) this avoids both a separate
    distinct-address pass and a join back on the address.
    """
    lookup, small = prepare_lookup(ranges, max_broadcast_rows)
    numbered = df.withColumn("ip_num", ip_to_number(F.col(ip_col)))
    return locate(numbered, lookup, broadcast=small).drop("ip_num")

"""Reference SQL (DuckDB dialect) over the stored tables, registered as views under their names.

These restate what the jobs compute in plain SQL, written independently of the Spark code, and
tests compare both. Non-ASCII bytes of a payload that is not valid UTF-8 are compared in escaped
form, which leaves every ASCII field the reports read unchanged.
"""

# Characters U+0000 to U+0020 stripped from both ends of a field.
_CTL = "(SELECT string_agg(chr(i::INT), '') FROM range(0, 33) t(i))"

TYPED_REQUESTS_SQL = f"""
WITH rec AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS arrival, any_value(value) AS value
  FROM log_messages GROUP BY topic, "partition", "offset"
), lines AS (
  SELECT topic, "partition", "offset", arrival,
         coalesce(try(decode(value)), value::VARCHAR) AS line
  FROM rec WHERE value IS NOT NULL
), kept AS (
  SELECT *, string_split(line, '^^A') AS f FROM lines
  WHERE contains(line, 'GET') OR contains(line, 'POST')
), fields AS (
  SELECT topic, "partition", "offset", arrival, line, len(f) AS n,
         trim(f[1], {_CTL}) AS ip, trim(f[2], {_CTL}) AS tm, trim(f[3], {_CTL}) AS request,
         trim(f[5], {_CTL}) AS status, trim(f[8], {_CTL}) AS device, trim(f[13], {_CTL}) AS lat
  FROM kept
), checked AS (
  SELECT *,
    CASE WHEN n < 13 THEN 'short'
         WHEN NOT coalesce(regexp_full_match(status, '[0-9]+') AND try_cast(status AS HUGEINT) <= 2147483647, false)
           THEN 'bad_status'
         WHEN NOT regexp_full_match(tm, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
              OR try_strptime(tm, '%d/%b/%Y:%H:%M:%S %z') IS NULL THEN 'bad_time'
    END AS reason
  FROM fields
)
"""

TYPED_REQUESTS_SELECT = """
, req AS (
  SELECT topic, "partition", "offset", try_strptime(tm, '%d/%b/%Y:%H:%M:%S %z') AS ts, ip,
         string_split(request, ' ')[1] AS method, string_split(request, ' ')[2] AS path,
         status::INT AS status, CASE WHEN device = '' THEN '-' ELSE device END AS device_id,
         CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN lat::DOUBLE END AS latency,
         arrival
  FROM checked WHERE reason IS NULL
)
"""

REQUESTS_CTE = TYPED_REQUESTS_SQL + TYPED_REQUESTS_SELECT

MINUTE_REQUEST_REPORT_SQL = REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, count(*) AS pv_minute,
  count(*) FILTER (WHERE status >= 400) AS errs_minute,
  count(*) FILTER (WHERE status = 400) AS errs_400, count(*) FILTER (WHERE status = 404) AS errs_404,
  count(*) FILTER (WHERE status = 405) AS errs_405, count(*) FILTER (WHERE status = 408) AS errs_408,
  count(*) FILTER (WHERE status = 499) AS errs_499, count(*) FILTER (WHERE status = 502) AS errs_502,
  count(*) FILTER (WHERE status = 503) AS errs_503, count(DISTINCT device_id) AS uv_minute
FROM req GROUP BY 1
"""

REJECTED_LINES_SQL = TYPED_REQUESTS_SQL + """
SELECT topic, "partition", "offset", reason FROM checked WHERE reason IS NOT NULL
"""

ERRORS_BY_STATUS_SQL = REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, status, count(*) AS n
FROM req WHERE status >= 400 GROUP BY 1, 2
"""

ABNORMAL_IP_REPORT_SQL = REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, ip, count(*) AS frequency
FROM req GROUP BY 1, 2 HAVING count(*) > 50
"""

EXACT_DAILY_VISITORS_SQL = REQUESTS_CTE + """
SELECT CAST(ts AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) AS day,
       count(DISTINCT device_id) AS uv, count(*) AS requests
FROM req GROUP BY 1
"""

# Interpolated percentiles, rank (n+1)p: x1 below rank 1, xn from rank n, else linear between
# the neighbours (DuckDB's quantile_cont uses another rule, so the rule is spelled out).
MINUTE_LATENCY_REPORT_SQL = REQUESTS_CTE + """
, v AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, latency,
         row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 MINUTE, ts) ORDER BY latency) AS r,
         count(*) OVER (PARTITION BY time_bucket(INTERVAL 1 MINUTE, ts)) AS n
  FROM req WHERE latency IS NOT NULL AND isfinite(latency)
), lv AS (
  SELECT * FROM (VALUES (0.99, 'pen99th'), (0.95, 'pen95th'), (0.75, 'pen75th'), (0.50, 'pen50th')) t(p, name)
), k AS (
  SELECT DISTINCT time, n, p::DOUBLE AS p, name, (n + 1) * p::DOUBLE AS f, floor((n + 1) * p::DOUBLE)::BIGINT AS i
  FROM v CROSS JOIN lv
), q AS (
  SELECT k.time, k.name,
    CASE WHEN k.i < 1 THEN max(v.latency) FILTER (WHERE v.r = 1)
         WHEN k.i >= k.n THEN max(v.latency) FILTER (WHERE v.r = k.n)
         ELSE max(v.latency) FILTER (WHERE v.r = k.i)
              + (k.f - k.i) * (max(v.latency) FILTER (WHERE v.r = k.i + 1) - max(v.latency) FILTER (WHERE v.r = k.i))
    END AS val
  FROM k JOIN v ON v.time = k.time GROUP BY k.time, k.name, k.i, k.n, k.f
)
SELECT time,
  max(val) FILTER (WHERE name = 'pen99th') AS pen99th, max(val) FILTER (WHERE name = 'pen95th') AS pen95th,
  max(val) FILTER (WHERE name = 'pen75th') AS pen75th, max(val) FILTER (WHERE name = 'pen50th') AS pen50th
FROM q GROUP BY time
"""

IP_RANGE_TABLE_SQL = f"""
WITH t AS (
  SELECT line_no, string_split(trim(value, {_CTL}), ' ') AS tok FROM ip_range_lines
), p AS (
  SELECT line_no AS priority, len(tok) AS n,
    CASE WHEN regexp_full_match(tok[1], '[0-9]+') THEN try_cast(tok[1] AS HUGEINT) END AS b,
    CASE WHEN regexp_full_match(tok[2], '[0-9]+') THEN try_cast(tok[2] AS HUGEINT) END AS e,
    tok[3] AS country, tok[5] AS province
  FROM t
)
SELECT priority, b::BIGINT AS "begin", e::BIGINT AS "end", country, province,
  CASE WHEN country = '*' THEN 'unknown_country'
       WHEN country = '中国' AND province = '*' THEN 'unknown_proc'
       WHEN country = '中国' THEN province ELSE country END AS location,
  country <> '中国' AS is_foreign
FROM p WHERE n >= 5 AND b IS NOT NULL AND e IS NOT NULL AND e <= 4294967295 AND b <= e
"""

LOCATE_IPS_SQL = REQUESTS_CTE + ", rng AS (" + IP_RANGE_TABLE_SQL + """)
, ips AS (
  SELECT DISTINCT ip,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
          AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: x::INT <= 255))
         THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b)
    END AS ip_num
  FROM req
)
SELECT ips.ip, ips.ip_num, arg_min(rng.priority, rng.priority) AS priority,
  coalesce(arg_min(rng.location, rng.priority), 'unknown') AS location,
  arg_min(rng.is_foreign, rng.priority) AS is_foreign
FROM ips LEFT JOIN rng ON ips.ip_num BETWEEN rng."begin" AND rng."end"
GROUP BY ips.ip, ips.ip_num
"""

INGEST_PROGRESS_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records, max("timestamp") AS last_arrival
FROM log_messages GROUP BY 1, 2
"""

CONSUMER_LAG_SQL = """
WITH p AS (SELECT topic, "partition", max("offset") AS max_offset FROM log_messages GROUP BY 1, 2),
e AS (
  SELECT topic, "partition", arg_max(end_offset, (observed_at, end_offset)) AS end_offset
  FROM partition_end_offsets WHERE end_offset IS NOT NULL GROUP BY 1, 2
)
SELECT p.topic, p."partition", p.max_offset, e.end_offset,
       coalesce(e.end_offset - (p.max_offset + 1), 0) AS lag
FROM p LEFT JOIN e USING (topic, "partition")
"""

CONSUMER_LAG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, "offset" FROM offset_commits),
e AS (
  SELECT c.group_id, c.topic, c."partition", c.committed_at, c."offset",
         arg_max(o.end_offset, (o.observed_at, o.end_offset)) AS end_offset
  FROM c LEFT JOIN partition_end_offsets o
    ON o.topic = c.topic AND o."partition" = c."partition" AND o.observed_at <= c.committed_at
   AND o.end_offset IS NOT NULL
  GROUP BY ALL
)
SELECT group_id, topic, "partition", committed_at, "offset", end_offset,
       end_offset - ("offset" + 1) AS lag,
       coalesce("offset" < lag("offset") OVER (PARTITION BY group_id, topic, "partition"
                                               ORDER BY committed_at, "offset"), false) AS rewind
FROM e
"""

RESUME_OFFSETS_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS earliest, max("offset") AS mx FROM log_messages GROUP BY 1, 2),
e AS (
  SELECT topic, "partition", arg_max(end_offset, (observed_at, end_offset)) AS end_offset
  FROM partition_end_offsets WHERE end_offset IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT topic, "partition", arg_max("offset", (committed_at, "offset")) AS committed
  FROM offset_commits WHERE group_id = 'weblog_metrics' GROUP BY 1, 2
),
j AS (
  SELECT s.topic, s."partition", s.earliest, coalesce(e.end_offset, s.mx + 1) AS latest, c.committed
  FROM s LEFT JOIN e USING (topic, "partition") LEFT JOIN c USING (topic, "partition")
)
SELECT topic, "partition",
  CASE WHEN committed IS NULL THEN earliest
       WHEN committed + 1 > latest THEN latest
       WHEN committed + 1 < earliest THEN earliest ELSE committed + 1 END AS start_offset,
  CASE WHEN committed IS NULL THEN 'default'
       WHEN committed + 1 > latest OR committed + 1 < earliest THEN 'clamped' ELSE 'commit' END AS source
FROM j
"""

BY_QUERY = {
    "minute_request_report": MINUTE_REQUEST_REPORT_SQL,
    "errors_by_status": ERRORS_BY_STATUS_SQL,
    "abnormal_ip_report": ABNORMAL_IP_REPORT_SQL,
    "exact_daily_visitors": EXACT_DAILY_VISITORS_SQL,
    "minute_latency_report": MINUTE_LATENCY_REPORT_SQL,
    "locate_ips": LOCATE_IPS_SQL,
    "ingest_progress": INGEST_PROGRESS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "consumer_lag_history": CONSUMER_LAG_HISTORY_SQL,
    "resume_offsets": RESUME_OFFSETS_SQL,
}

HOURLY_REQUEST_SUMMARY_SQL = REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS time, count(*) AS pv,
  count(*) FILTER (WHERE status >= 400) AS errs,
  count(*) FILTER (WHERE status = 400) AS errs_400, count(*) FILTER (WHERE status = 404) AS errs_404,
  count(*) FILTER (WHERE status = 405) AS errs_405, count(*) FILTER (WHERE status = 408) AS errs_408,
  count(*) FILTER (WHERE status = 499) AS errs_499, count(*) FILTER (WHERE status = 502) AS errs_502,
  count(*) FILTER (WHERE status = 503) AS errs_503, count(DISTINCT device_id) AS uv
FROM req GROUP BY 1
"""

ARRIVAL_MINUTE_COUNTS_SQL = REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, arrival) AS time, count(*) AS pv,
  count(*) FILTER (WHERE status >= 400) AS errors, count(DISTINCT device_id) AS uv,
  count(*) FILTER (WHERE ts < time_bucket(INTERVAL 1 MINUTE, arrival)) AS late
FROM req GROUP BY 1
"""

REQUESTS_BY_IP_SQL = REQUESTS_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, ip, count(*) AS frequency FROM req GROUP BY 1, 2
"""

DAILY_ABNORMAL_IPS_SQL = REQUESTS_CTE + """
SELECT CAST(ts AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) AS day, ip, count(*) AS frequency,
       count(DISTINCT device_id) AS devices, count(DISTINCT time_bucket(INTERVAL 1 MINUTE, ts)) AS active_minutes
FROM req GROUP BY 1, 2 HAVING count(*) > 50
"""

TIME_LABELS_SQL = REQUESTS_CTE + """
SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, ts) AS time,
  strftime(time_bucket(INTERVAL 1 MINUTE, ts) AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%Y/%m/%d %H:%M') AS label,
  epoch(time_bucket(INTERVAL 1 MINUTE, ts))::BIGINT AS epoch
FROM req
"""

ABNORMAL_IP_COUNT_SQL = REQUESTS_CTE + """
, per_ip AS (SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, ip, count(*) AS c FROM req GROUP BY 1, 2),
span AS (SELECT min(time) AS lo, max(time) AS hi FROM per_ip),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS time FROM span)
SELECT g.time, count(p.ip) FILTER (WHERE p.c > 50) AS n
FROM grid g LEFT JOIN per_ip p ON p.time = g.time GROUP BY g.time
"""

EVENT_TIME_LATENESS_SQL = REQUESTS_CTE + """
SELECT topic, "partition", "offset", time_bucket(INTERVAL 1 MINUTE, ts) AS minute,
  (epoch_us(arrival) - epoch_us(ts)) / 1e6 AS lateness_s,
  arrival >= time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 11 MINUTE AS late
FROM req
"""

# Archived files: each stored row is already text; copies of (file, line_no) count once.
LOG_FILE_LINES_SQL = f"""
SELECT DISTINCT ON (file, line_no) file, line_no, regexp_replace(value, '[\\r\\n]+$', '') AS line
FROM access_lines WHERE trim(value, {_CTL}) <> ''
"""

LOG_FILE_BACKFILL_SQL = (
    REQUESTS_CTE
    .replace('''SELECT topic, "partition", "offset", any_value("timestamp") AS arrival, any_value(value) AS value
  FROM log_messages GROUP BY topic, "partition", "offset"''',
             f'''SELECT 'file' AS topic, 0 AS "partition", 0 AS "offset", NULL::TIMESTAMPTZ AS arrival, line AS value
  FROM ({LOG_FILE_LINES_SQL})''')
    .replace("coalesce(try(decode(value)), value::VARCHAR) AS line", "value AS line")
) + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, count(*) AS pv_minute,
  count(*) FILTER (WHERE status >= 400) AS errs_minute,
  count(*) FILTER (WHERE status = 400) AS errs_400, count(*) FILTER (WHERE status = 404) AS errs_404,
  count(*) FILTER (WHERE status = 405) AS errs_405, count(*) FILTER (WHERE status = 408) AS errs_408,
  count(*) FILTER (WHERE status = 499) AS errs_499, count(*) FILTER (WHERE status = 502) AS errs_502,
  count(*) FILTER (WHERE status = 503) AS errs_503, count(DISTINCT device_id) AS uv_minute
FROM req GROUP BY 1
"""

BY_QUERY.update({
    "hourly_request_summary": HOURLY_REQUEST_SUMMARY_SQL,
    "arrival_minute_counts": ARRIVAL_MINUTE_COUNTS_SQL,
    "requests_by_ip": REQUESTS_BY_IP_SQL,
    "daily_abnormal_ips": DAILY_ABNORMAL_IPS_SQL,
    "time_labels": TIME_LABELS_SQL,
    "abnormal_ip_count": ABNORMAL_IP_COUNT_SQL,
    "log_file_backfill": LOG_FILE_BACKFILL_SQL,
})

IP_TO_NUMBER_SQL = REQUESTS_CTE + """
SELECT DISTINCT ip,
  CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
        AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: x::INT <= 255))
       THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b)
  END AS ip_num
FROM req
"""

NUMBER_TO_IP_SQL = "WITH r AS (" + IP_RANGE_TABLE_SQL + """)
SELECT DISTINCT "begin",
  concat_ws('.', ("begin" >> 24) & 255, ("begin" >> 16) & 255, ("begin" >> 8) & 255, "begin" & 255) AS ip
FROM r
"""

# Every stored row is classified; a record's class is that of any of its (identical) copies.
REJECT_COUNTS_SQL = f"""
WITH rows_ AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL ELSE coalesce(try(decode(value)), value::VARCHAR) END AS line
  FROM log_messages
), f AS (
  SELECT *, string_split(line, '^^A') AS fl FROM rows_
), c AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN line IS NULL THEN 'null_value'
         WHEN NOT (contains(line, 'GET') OR contains(line, 'POST')) THEN 'filtered'
         WHEN len(fl) < 13 THEN 'short'
         WHEN NOT coalesce(regexp_full_match(trim(fl[5], {_CTL}), '[0-9]+')
                           AND try_cast(trim(fl[5], {_CTL}) AS HUGEINT) <= 2147483647, false) THEN 'bad_status'
         WHEN NOT regexp_full_match(trim(fl[2], {_CTL}),
                '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}')
              OR try_strptime(trim(fl[2], {_CTL}), '%d/%b/%Y:%H:%M:%S %z') IS NULL THEN 'bad_time'
    END AS label
  FROM f
), rec AS (
  SELECT topic, "partition", "offset", min("timestamp") AS t, count(*) AS copies, max(label) AS label
  FROM c GROUP BY 1, 2, 3
), flat AS (
  SELECT time_bucket(INTERVAL 1 HOUR, t) AS time, 'duplicate' AS reason, copies - 1 AS k FROM rec WHERE copies > 1
  UNION ALL
  SELECT time_bucket(INTERVAL 1 HOUR, t), label, 1 FROM rec WHERE label IS NOT NULL
)
SELECT time, reason, sum(k)::BIGINT AS n FROM flat GROUP BY 1, 2
"""

_LOCATED_CTE = ", rng AS (" + IP_RANGE_TABLE_SQL + """)
, ipn AS (
  SELECT DISTINCT ip,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
          AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: x::INT <= 255))
         THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: x::BIGINT), lambda a, b: a * 256 + b)
    END AS ip_num
  FROM req
), loc AS (
  SELECT ipn.ip, coalesce(arg_min(rng.location, rng.priority), 'unknown') AS location,
         arg_min(rng.is_foreign, rng.priority) AS is_foreign
  FROM ipn LEFT JOIN rng ON ipn.ip_num BETWEEN rng."begin" AND rng."end" GROUP BY ipn.ip
)
"""

PROVINCE_TRAFFIC_REPORT_SQL = REQUESTS_CTE + _LOCATED_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, loc.location AS province, count(*) AS uv,
       count(DISTINCT req.ip) AS distinct_ips
FROM req JOIN loc USING (ip) GROUP BY 1, 2
"""

LOCATION_DAILY_SUMMARY_SQL = REQUESTS_CTE + _LOCATED_CTE + """
SELECT CAST(ts AT TIME ZONE 'UTC' + INTERVAL 8 HOUR AS DATE) AS day, loc.location, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors, count(DISTINCT req.ip) AS distinct_ips,
       count(DISTINCT device_id) AS devices, bool_or(loc.is_foreign) AS "foreign"
FROM req JOIN loc USING (ip) GROUP BY 1, 2
"""

RESTATE_LATE_WINDOWS_SQL = REQUESTS_CTE + """
, m AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS time, count(*) AS pv_minute,
    count(*) FILTER (WHERE status >= 400) AS errs_minute,
    count(*) FILTER (WHERE status = 400) AS errs_400, count(*) FILTER (WHERE status = 404) AS errs_404,
    count(*) FILTER (WHERE status = 405) AS errs_405, count(*) FILTER (WHERE status = 408) AS errs_408,
    count(*) FILTER (WHERE status = 499) AS errs_499, count(*) FILTER (WHERE status = 502) AS errs_502,
    count(*) FILTER (WHERE status = 503) AS errs_503, count(DISTINCT device_id) AS uv_minute,
    count(*) FILTER (WHERE arrival >= time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 11 MINUTE) AS late
  FROM req GROUP BY 1
)
SELECT * FROM m WHERE late > 0
"""

BY_QUERY.update({
    "reject_counts": REJECT_COUNTS_SQL,
    "province_traffic_report": PROVINCE_TRAFFIC_REPORT_SQL,
    "location_daily_summary": LOCATION_DAILY_SUMMARY_SQL,
    "restate_late_windows": RESTATE_LATE_WINDOWS_SQL,
})

# Bursts by direct sessionization of each address's requests (no per-minute shortcut).
IP_BURSTS_SQL = REQUESTS_CTE + """
, o AS (
  SELECT ip, ts, device_id,
    CASE WHEN lag(ts) OVER (PARTITION BY ip ORDER BY ts) IS NULL
           OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 60000000 THEN 1 ELSE 0 END AS new
  FROM req
), b AS (
  SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM o
)
SELECT ip, min(ts) AS start, max(ts) AS "end", count(*) AS requests, count(DISTINCT device_id) AS devices,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM b GROUP BY ip, burst HAVING count(*) > 50
"""

BY_QUERY["ip_bursts"] = IP_BURSTS_SQL

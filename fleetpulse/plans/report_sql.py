"""The same reports as plain SQL (DuckDB dialect), for reports that need no JSON decoding,
over the tables registered as views under their names. Tests compare the Spark reports
with these independent statements."""

# Redelivery per log partition: rows, distinct offsets, repeated offsets, surplus copies.
DUPLICATE_DELIVERY_SQL = """
SELECT partition,
       sum(n) AS rows,
       count(*) AS offsets,
       count(*) FILTER (WHERE n > 1) AS repeated_offsets,
       sum(n) - count(*) AS surplus,
       min("offset") AS min_offset,
       max("offset") AS max_offset
FROM (SELECT partition, "offset", count(*) AS n FROM car_feed GROUP BY partition, "offset")
GROUP BY partition
"""

# Records whose time is older than that of an earlier offset in the same partition.
LATE_ARRIVAL_SQL = """
WITH d AS (SELECT DISTINCT partition, "offset", "timestamp" FROM car_feed),
w AS (
  SELECT partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM d
)
SELECT partition,
       count(*) AS records,
       count(*) FILTER (WHERE prior > "timestamp") AS late,
       coalesce(max(epoch_us(prior) - epoch_us("timestamp")) FILTER (WHERE prior > "timestamp") / 1e6, 0.0)
         AS max_lag_seconds,
       count(*) FILTER (WHERE prior > "timestamp"
                          AND epoch_us(prior) - epoch_us("timestamp") > 3600000000) AS late_over_hour
FROM w
GROUP BY partition
"""

# Every distinct record time in whole milliseconds with its chart label (UTC).
TIME_LABELS_SQL = """
WITH t AS (SELECT DISTINCT CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS ts_ms FROM car_feed)
SELECT ts_ms,
       strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S.')
         || CASE WHEN ((ts_ms % 1000) + 1000) % 1000 < 10 THEN '0' ELSE '' END
         || CAST(((ts_ms % 1000) + 1000) % 1000 AS VARCHAR) AS label
FROM t
"""

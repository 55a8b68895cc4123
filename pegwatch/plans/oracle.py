"""Expected-result SQL (DuckDB dialect) stating what each query returns.

The SQL runs over the landed tables registered as views under their names
(``ticks``, ``rounds``, ``feeds``, ``watchlist``, ``snapshots``). It uses the
plain 24-hour ``RANGE`` frame, so it is an independent statement of the
results the fast Spark path must reproduce. Tests compare the two.
"""

from __future__ import annotations

# Health rows: deviation recomputed from the price; three bands on the
# unrounded double distance.
HEALTH_CTE = """
health AS (
  SELECT "timestamp", token, price,
         price - 1.0 AS deviation_from_peg,
         abs(price - 1.0) AS abs_deviation_from_peg,
         (price - 1.0) * 100 AS deviation_from_peg_pct,
         CASE WHEN abs(price - 1.0) <= 0.001 THEN 'healthy'
              WHEN abs(price - 1.0) <= 0.005 THEN 'warning'
              ELSE 'critical' END AS peg_status,
         loaded_at
  FROM ticks
)"""

# Trailing 24-hour frame statistics per token, both ends inclusive.
FRAME_CTE = """
framed AS (
  SELECT token, "timestamp", price, deviation_from_peg,
         avg(deviation_from_peg) OVER w AS rolling_mean_24h,
         stddev_pop(deviation_from_peg) OVER w AS sd_pop,
         stddev_samp(deviation_from_peg) OVER w AS sd_samp,
         count(*) OVER w AS observations_24h
  FROM health
  WINDOW w AS (PARTITION BY token ORDER BY "timestamp"
               RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
)"""

# Population z-score model: NULL z on a flat frame, frames of two or more.
ZPOP_CTE = """
zpop_raw AS (
  SELECT token, "timestamp", price, deviation_from_peg, rolling_mean_24h,
         sd_pop AS rolling_stddev_24h, observations_24h,
         CASE WHEN sd_pop > 0 THEN (deviation_from_peg - rolling_mean_24h) / sd_pop END AS zscore
  FROM framed
),
zpop AS (
  SELECT token, "timestamp", price, deviation_from_peg, rolling_mean_24h, rolling_stddev_24h,
         observations_24h, zscore,
         CASE WHEN round(abs(zscore), 9) > 2 THEN 'outlier'
              WHEN round(abs(zscore), 9) > 1 THEN 'unusual'
              ELSE 'normal' END AS zscore_status
  FROM zpop_raw
  WHERE observations_24h >= 2
)"""

# Sample z-score model: z is 0 when the stddev is 0 or undefined.
ZSAMP_CTE = """
zsamp_raw AS (
  SELECT "timestamp", token, price, deviation_from_peg, rolling_mean_24h,
         sd_samp AS rolling_stddev_24h,
         CASE WHEN sd_samp > 0 THEN (deviation_from_peg - rolling_mean_24h) / sd_samp
              ELSE 0.0 END AS zscore
  FROM framed
),
zsamp AS (
  SELECT "timestamp", token, price, deviation_from_peg, rolling_mean_24h, rolling_stddev_24h,
         zscore,
         CASE WHEN round(abs(zscore), 9) > 2 THEN 'outlier'
              WHEN round(abs(zscore), 9) > 1 THEN 'unusual'
              ELSE 'normal' END AS zscore_status
  FROM zsamp_raw
)"""

ZPOP_PREFIX = "WITH " + ",".join([HEALTH_CTE, FRAME_CTE, ZPOP_CTE])
ZSAMP_PREFIX = "WITH " + ",".join([HEALTH_CTE, FRAME_CTE, ZSAMP_CTE])

PEG_HEALTH_SQL = "WITH " + HEALTH_CTE + """
SELECT "timestamp", token, price, deviation_from_peg, abs_deviation_from_peg,
       deviation_from_peg_pct, peg_status, loaded_at
FROM health"""

ROLLING_MEAN_SQL = "WITH " + ",".join([HEALTH_CTE, FRAME_CTE]) + """
SELECT token, "timestamp", price, deviation_from_peg, rolling_mean_24h FROM framed"""

ROLLING_STDDEV_POP_SQL = "WITH " + ",".join([HEALTH_CTE, FRAME_CTE]) + """
SELECT token, "timestamp", price, deviation_from_peg, sd_pop AS rolling_stddev_24h FROM framed"""

ROLLING_STDDEV_SAMP_SQL = "WITH " + ",".join([HEALTH_CTE, FRAME_CTE]) + """
SELECT token, "timestamp", price, deviation_from_peg, sd_samp AS rolling_stddev_24h FROM framed"""

ROLLING_COUNT_SQL = "WITH " + ",".join([HEALTH_CTE, FRAME_CTE]) + """
SELECT token, "timestamp", price, observations_24h FROM framed"""

PEG_ZSCORE_POPULATION_SQL = ZPOP_PREFIX + """
SELECT * FROM zpop"""

PEG_ZSCORE_SAMPLE_SQL = ZSAMP_PREFIX + """
SELECT * FROM zsamp"""

ZSCORE_FOR_PERIOD_SQL = ZPOP_PREFIX + """
SELECT * FROM zpop WHERE "timestamp" BETWEEN 1711929600 AND 1712534399"""

MODEL_ORDER_SQL = "WITH " + HEALTH_CTE + """
SELECT row_number() OVER (ORDER BY token ASC, "timestamp" DESC, price DESC NULLS LAST) AS position,
       token, "timestamp", price, deviation_from_peg, peg_status
FROM health"""

READ_ROUNDS_SQL = """
SELECT feed_address, polled_at, answer, decimals, round_id, updated_at FROM rounds"""

# Watched feeds: registry rows whose symbol is on the watchlist (exact match).
WATCHED_CTE = """
watched AS (
  SELECT token_symbol, lower(feed_address) AS feed
  FROM feeds
  WHERE token_symbol IN (SELECT token_symbol FROM watchlist)
)"""

RESOLVE_FEEDS_SQL = "WITH " + WATCHED_CTE + """
SELECT w.token_symbol, r.feed_address, r.polled_at, r.answer, r.decimals
FROM rounds r JOIN watched w ON lower(r.feed_address) = w.feed"""

VALID_PRICE = "(answer IS NOT NULL AND decimals IS NOT NULL AND CAST(answer AS DOUBLE) / pow(10.0, decimals) > 0)"

SNAPSHOT_CTE = WATCHED_CTE + """,
snap AS (
  SELECT CAST(epoch_us(r.polled_at) // 1000000 AS BIGINT) AS "timestamp",
         w.token_symbol,
         CAST(r.answer AS DOUBLE) / pow(10.0, r.decimals) AS price,
         CAST(r.answer AS DOUBLE) / pow(10.0, r.decimals) - 1.0 AS deviation_from_peg
  FROM rounds r JOIN watched w ON lower(r.feed_address) = w.feed
  WHERE r.answer IS NOT NULL AND r.decimals IS NOT NULL
    AND CAST(r.answer AS DOUBLE) / pow(10.0, r.decimals) > 0
)"""

PRICE_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT "timestamp", token_symbol, price, deviation_from_peg FROM snap"""

UNRESOLVED_TOKENS_SQL = """
WITH wanted AS (SELECT DISTINCT token_symbol FROM watchlist WHERE token_symbol IS NOT NULL),
live AS (
  SELECT DISTINCT lower(feed_address) AS feed FROM rounds WHERE """ + VALID_PRICE + """
)
SELECT w.token_symbol,
       CASE WHEN f.token_symbol IS NULL THEN 'no_feed' ELSE 'no_valid_reading' END AS reason
FROM wanted w
LEFT JOIN feeds f ON f.token_symbol = w.token_symbol
WHERE f.token_symbol IS NULL
   OR lower(f.feed_address) NOT IN (SELECT feed FROM live)"""

REJECTED_READINGS_SQL = """
WITH per_feed AS (
  SELECT lower(f.feed_address) AS feed,
         bool_or(f.token_symbol IN (SELECT token_symbol FROM watchlist)) AS watched
  FROM feeds f GROUP BY 1
),
tagged AS (
  SELECT r.feed_address, r.polled_at, r.answer, r.decimals,
         CASE WHEN p.feed IS NULL THEN 'unknown_feed'
              WHEN NOT p.watched THEN 'not_watched'
              WHEN r.answer IS NULL OR r.decimals IS NULL THEN 'failed_read'
              WHEN CAST(r.answer AS DOUBLE) / pow(10.0, r.decimals) <= 0 THEN 'non_positive_price'
         END AS reason
  FROM rounds r LEFT JOIN per_feed p ON lower(r.feed_address) = p.feed
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

CONFORM_TICKS_SQL = """
SELECT "timestamp", token_symbol AS token, price, deviation_from_peg AS deviation_from_1
FROM snapshots"""

STORE_COUNTS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT token) AS token_count FROM ticks"""

SNAPSHOT_SUMMARY_SQL = """
SELECT count(*) AS row_count, avg(price) AS mean_price,
       avg(deviation_from_peg) AS mean_deviation,
       max(abs(deviation_from_peg)) AS max_abs_deviation,
       avg(deviation_from_peg) * 100 AS mean_deviation_pct,
       max(abs(deviation_from_peg)) * 100 AS max_abs_deviation_pct
FROM snapshots"""

LOAD_REPORT_SQL = """
SELECT count(*) AS rows_loaded,
       CASE WHEN count(*) > 0 THEN 'success' ELSE 'empty' END AS status,
       count(DISTINCT token_symbol) AS tokens_loaded
FROM snapshots"""

READ_TICKS_SQL = """
SELECT "timestamp", token, price, deviation_from_1, loaded_at FROM ticks"""

# Readings each z-score table is built over when snapshots are appended.
STORE_PLUS_SNAPSHOTS_HEALTH_CTE = """
health AS (
  SELECT "timestamp", token, price, price - 1.0 AS deviation_from_peg
  FROM (SELECT "timestamp", token, price FROM ticks
        UNION ALL
        SELECT "timestamp", token_symbol, price FROM snapshots)
)"""

SNAPSHOT_LOAD_AND_REFRESH_SQL = "WITH " + ",".join(
    [STORE_PLUS_SNAPSHOTS_HEALTH_CTE, FRAME_CTE, ZSAMP_CTE]
) + """
SELECT * FROM zsamp"""

WRITE_SNAPSHOT_CSV_SQL = """
SELECT "timestamp", token_symbol, price, deviation_from_peg FROM snapshots"""

HEALTH_SLICE_CTE = """
slice AS (
  SELECT *, make_timestamp("timestamp" * 1000000) AS datetime
  FROM health
  ORDER BY "timestamp" DESC, token ASC, price DESC NULLS LAST
  LIMIT {n}
)"""

HEALTH_SLICE_SQL = "WITH " + ",".join([HEALTH_CTE, HEALTH_SLICE_CTE.format(n=1000)]) + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, token ASC, price DESC NULLS LAST) AS INTEGER) AS position,
       "timestamp", token, price, deviation_from_peg, deviation_from_peg_pct, peg_status, datetime
FROM slice"""

CHRONOLOGICAL_HEALTH_SQL = "WITH " + ",".join([HEALTH_CTE, HEALTH_SLICE_CTE.format(n=1000)]) + """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" ASC, token DESC, price ASC NULLS FIRST) AS INTEGER) AS position,
       "timestamp", token, price, deviation_from_peg, deviation_from_peg_pct, peg_status, datetime
FROM slice"""

ZSCORE_SLICE_SQL = ZPOP_PREFIX + """,
slice AS (
  SELECT * FROM zpop ORDER BY "timestamp" DESC, token ASC, price DESC NULLS LAST LIMIT 5000
)
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, token ASC, price DESC NULLS LAST) AS INTEGER) AS position,
       "timestamp", token, price, deviation_from_peg, rolling_mean_24h, rolling_stddev_24h,
       zscore, zscore_status, make_timestamp("timestamp" * 1000000) AS datetime
FROM slice"""

# The token with the most rows, ties to the smallest string.
BUSIEST_CTE = """
busiest AS (
  SELECT token FROM ticks GROUP BY token ORDER BY count(*) DESC, token ASC LIMIT 1
)"""

HEALTH_FOR_TOKEN_SQL = "WITH " + ",".join([HEALTH_CTE, BUSIEST_CTE]) + """,
slice AS (
  SELECT * FROM health WHERE token = (SELECT token FROM busiest)
  ORDER BY "timestamp" DESC, price DESC NULLS LAST LIMIT 1000
)
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, price DESC NULLS LAST) AS INTEGER) AS position,
       "timestamp", token, price, deviation_from_peg, deviation_from_peg_pct, peg_status
FROM slice"""

CURRENT_HEALTH_SQL = "WITH " + ",".join([HEALTH_CTE, BUSIEST_CTE]) + """
SELECT token, "timestamp", price, deviation_from_peg, deviation_from_peg_pct, peg_status
FROM health WHERE token = (SELECT token FROM busiest)
ORDER BY "timestamp" DESC, price DESC NULLS LAST LIMIT 1"""

CURRENT_ZSCORE_SQL = ZPOP_PREFIX + "," + BUSIEST_CTE + """
SELECT token, "timestamp", zscore, rolling_mean_24h, rolling_stddev_24h, zscore_status
FROM zpop WHERE token = (SELECT token FROM busiest)
ORDER BY "timestamp" DESC, price DESC NULLS LAST LIMIT 1"""

CURRENT_ZSCORE_AS_CODED_SQL = ZPOP_PREFIX + "," + BUSIEST_CTE + """,
slice AS (
  SELECT * FROM zpop WHERE token = (SELECT token FROM busiest)
  ORDER BY "timestamp" DESC, price DESC NULLS LAST LIMIT 5000
)
SELECT token, "timestamp", zscore, rolling_mean_24h, rolling_stddev_24h, zscore_status
FROM slice ORDER BY "timestamp" ASC, price ASC NULLS FIRST LIMIT 1"""

RECENT_PRICES_SQL = "WITH " + ",".join([HEALTH_CTE, HEALTH_SLICE_CTE.format(n=1000)]) + """,
kept AS (SELECT * FROM slice WHERE token IS DISTINCT FROM 'DAI'),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, token ASC, price DESC NULLS LAST) AS position
  FROM kept
)
SELECT CAST(position AS INTEGER) AS position,
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS time_text,
       token, price, deviation_from_peg_pct, peg_status
FROM ranked WHERE position <= 50"""

RECENT_PRICES_AS_CODED_SQL = "WITH " + ",".join([HEALTH_CTE, HEALTH_SLICE_CTE.format(n=1000)]) + """,
kept AS (SELECT * FROM slice WHERE token IS DISTINCT FROM 'DAI'),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" ASC, token DESC, price ASC NULLS FIRST) AS position
  FROM kept
)
SELECT CAST(position AS INTEGER) AS position,
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS time_text,
       token, price, deviation_from_peg_pct, peg_status
FROM ranked WHERE position <= 50"""

RECENT_ZSCORES_SQL = ZPOP_PREFIX + """,
slice AS (
  SELECT * FROM zpop ORDER BY "timestamp" DESC, token ASC, price DESC NULLS LAST LIMIT 5000
),
kept AS (SELECT * FROM slice WHERE token IS DISTINCT FROM 'DAI'),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, token ASC, price DESC NULLS LAST) AS position
  FROM kept
)
SELECT CAST(position AS INTEGER) AS position,
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS time_text,
       token, zscore, zscore_status, deviation_from_peg
FROM ranked WHERE position <= 100"""

PIVOT_PRICES_SQL = "WITH " + HEALTH_CTE + """
SELECT make_timestamp("timestamp" * 1000000) AS datetime, token, avg(price) AS price
FROM health GROUP BY 1, 2"""

PIVOT_DEVIATIONS_SQL = "WITH " + HEALTH_CTE + """
SELECT make_timestamp("timestamp" * 1000000) AS datetime, token,
       avg(deviation_from_peg) AS deviation_from_peg
FROM health GROUP BY 1, 2"""

CROSS_TOKEN_MEAN_SQL = "WITH " + HEALTH_CTE + """,
cells AS (
  SELECT "timestamp", token, avg(price) AS price, avg(deviation_from_peg) AS deviation_from_peg
  FROM health WHERE token IS DISTINCT FROM 'DAI' GROUP BY 1, 2
)
SELECT make_timestamp("timestamp" * 1000000) AS datetime, avg(price) AS price,
       avg(deviation_from_peg) AS deviation_from_peg
FROM cells GROUP BY 1"""

LATEST_PER_TOKEN_SQL = "WITH " + HEALTH_CTE + """,
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY token
                               ORDER BY "timestamp" DESC, price DESC NULLS LAST) AS k
  FROM health WHERE token IS DISTINCT FROM 'DAI'
)
SELECT token,
       arg_min("timestamp", k) FILTER (WHERE "timestamp" IS NOT NULL) AS "timestamp",
       arg_min(price, k) FILTER (WHERE price IS NOT NULL) AS price,
       arg_min(deviation_from_peg, k) FILTER (WHERE deviation_from_peg IS NOT NULL) AS deviation_from_peg,
       arg_min(deviation_from_peg_pct, k) FILTER (WHERE deviation_from_peg_pct IS NOT NULL) AS deviation_from_peg_pct,
       arg_min(peg_status, k) FILTER (WHERE peg_status IS NOT NULL) AS peg_status
FROM ordered GROUP BY token"""

ZSCORE_HEATMAP_SQL = ZPOP_PREFIX + """
SELECT token, make_timestamp("timestamp" * 1000000) AS datetime, avg(zscore) AS zscore
FROM zpop WHERE token IS DISTINCT FROM 'DAI' AND zscore IS NOT NULL
GROUP BY 1, 2"""

ZSCORE_PIVOT_SQL = ZPOP_PREFIX + """
SELECT make_timestamp("timestamp" * 1000000) AS datetime, token, avg(zscore) AS zscore
FROM zpop WHERE token IS DISTINCT FROM 'DAI'
GROUP BY 1, 2"""

ZSCORE_HISTOGRAM_SQL = ZPOP_PREFIX + """,
vals AS (SELECT zscore AS z FROM zpop WHERE token IS DISTINCT FROM 'DAI' AND zscore IS NOT NULL),
rng AS (SELECT min(z) AS lo, max(z) AS hi FROM vals),
binned AS (
  SELECT CAST(CASE WHEN hi = lo THEN 1
                   ELSE least(floor(30.0 * (z - lo) / (hi - lo)) + 1, 30) END AS INTEGER) AS bin,
         lo, hi
  FROM vals, rng
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 30.0 AS bin_start, lo + bin * (hi - lo) / 30.0 AS bin_end,
       count(*) AS frequency
FROM binned GROUP BY bin, lo, hi"""

STATUS_COUNTS_SQL = ZPOP_PREFIX + """,
counts AS (
  SELECT zscore_status, count(*) AS count FROM zpop WHERE token IS DISTINCT FROM 'DAI' GROUP BY 1
)
SELECT zscore_status, count,
       CAST(row_number() OVER (ORDER BY count DESC, zscore_status ASC) AS INTEGER) AS rank
FROM counts"""

DISTINCT_TOKENS_SQL = """
WITH firsts AS (SELECT token, min("timestamp") AS first_timestamp FROM ticks GROUP BY token)
SELECT token, first_timestamp,
       CAST(row_number() OVER (ORDER BY first_timestamp ASC, token ASC) AS INTEGER) AS position
FROM firsts"""

TOKEN_SERIES_SQL = "WITH " + HEALTH_CTE + """
SELECT make_timestamp("timestamp" * 1000000) AS datetime, token, price, deviation_from_peg
FROM health WHERE token IS DISTINCT FROM 'DAI'"""

EXCLUDE_TOKENS_SQL = "WITH " + HEALTH_CTE + """
SELECT "timestamp", token, price, deviation_from_peg, peg_status
FROM health WHERE token IS DISTINCT FROM 'DAI'"""

EPOCH_TO_DATETIME_SQL = """
SELECT DISTINCT "timestamp", make_timestamp("timestamp" * 1000000) AS datetime FROM ticks"""

FORMAT_TIME_SQL = """
SELECT DISTINCT "timestamp",
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%d %H:%M:%S') AS time_text
FROM ticks"""

STATUS_LABEL_SQL = ZPOP_PREFIX + """,
newest_health AS (
  SELECT token, peg_status FROM (
    SELECT token, peg_status,
           row_number() OVER (PARTITION BY token ORDER BY "timestamp" DESC, price DESC NULLS LAST) AS k
    FROM health) WHERE k = 1
),
newest_z AS (
  SELECT token, zscore_status FROM (
    SELECT token, zscore_status,
           row_number() OVER (PARTITION BY token ORDER BY "timestamp" DESC, price DESC NULLS LAST) AS k
    FROM zpop) WHERE k = 1
)
SELECT h.token,
       upper(substr(h.peg_status, 1, 1)) || substr(h.peg_status, 2) AS peg_label,
       coalesce(upper(substr(z.zscore_status, 1, 1)) || substr(z.zscore_status, 2), 'Unknown') AS zscore_label
FROM newest_health h LEFT JOIN newest_z z ON h.token = z.token"""


DAILY_PEG_SUMMARY_SQL = "WITH " + HEALTH_CTE + """
SELECT token, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day,
       count(*) AS ticks,
       count(*) FILTER (WHERE peg_status = 'healthy') AS healthy,
       count(*) FILTER (WHERE peg_status = 'warning') AS warning,
       count(*) FILTER (WHERE peg_status = 'critical') AS critical,
       count(*) FILTER (WHERE peg_status = 'healthy') / count(*) AS healthy_share,
       min(price) AS min_price, max(price) AS max_price,
       avg(deviation_from_peg) AS mean_deviation,
       max(abs_deviation_from_peg) AS max_abs_deviation
FROM health GROUP BY 1, 2"""


FEED_STALENESS_SQL = "WITH " + WATCHED_CTE + """,
resolved AS (
  SELECT w.token_symbol, r.polled_at, r.answer, r.decimals, r.updated_at,
         (r.answer IS NOT NULL AND r.decimals IS NOT NULL
          AND CAST(r.answer AS DOUBLE) / pow(10.0, r.decimals) > 0) AS valid
  FROM rounds r JOIN watched w ON lower(r.feed_address) = w.feed
),
counts AS (
  SELECT token_symbol, count(*) AS readings,
         count(*) FILTER (WHERE valid) AS valid_readings,
         count(*) FILTER (WHERE answer IS NULL OR decimals IS NULL) AS failed_reads,
         min(polled_at) FILTER (WHERE valid) AS first_valid_at,
         max(polled_at) FILTER (WHERE valid) AS last_valid_at,
         max(CAST(epoch_us(polled_at) // 1000000 AS BIGINT) - updated_at) FILTER (WHERE valid) AS longest_lag_seconds
  FROM resolved GROUP BY 1
),
secs AS (
  SELECT DISTINCT token_symbol, CAST(epoch_us(polled_at) // 1000000 AS BIGINT) AS sec
  FROM resolved WHERE valid
),
gaps AS (
  SELECT token_symbol, max(gap) AS longest_gap_seconds FROM (
    SELECT token_symbol, sec - lag(sec) OVER (PARTITION BY token_symbol ORDER BY sec) AS gap FROM secs
  ) GROUP BY 1
)
SELECT w.token_symbol, w.feed,
       coalesce(c.readings, 0) AS readings,
       coalesce(c.valid_readings, 0) AS valid_readings,
       coalesce(c.failed_reads, 0) AS failed_reads,
       c.failed_reads / c.readings AS failed_share,
       c.first_valid_at, c.last_valid_at, g.longest_gap_seconds, c.longest_lag_seconds
FROM watched w
LEFT JOIN counts c ON c.token_symbol = w.token_symbol
LEFT JOIN gaps g ON g.token_symbol = w.token_symbol"""


DEPEG_EPISODES_SQL = "WITH " + HEALTH_CTE + """,
secs AS (
  SELECT token, "timestamp", bool_or(peg_status = 'critical') AS crit, count(*) AS ticks,
         min(price) AS min_price, max(price) AS max_price, max(abs_deviation_from_peg) AS max_abs
  FROM health WHERE price IS NOT NULL GROUP BY 1, 2
),
marked AS (
  SELECT *, sum(CASE WHEN crit THEN 0 ELSE 1 END)
              OVER (PARTITION BY token ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS grp
  FROM secs
)
SELECT token, min("timestamp") AS start_timestamp, max("timestamp") AS end_timestamp,
       max("timestamp") - min("timestamp") AS duration_seconds,
       count(*) AS polled_seconds, sum(ticks) AS ticks,
       min(min_price) AS min_price, max(max_price) AS max_price, max(max_abs) AS max_abs_deviation
FROM marked WHERE crit GROUP BY token, grp"""


FORMAT_METRICS_SQL = ZPOP_PREFIX + """,
newest_health AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY "timestamp" DESC, price DESC NULLS LAST) AS k
    FROM health) WHERE k = 1
),
newest_z AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY "timestamp" DESC, price DESC NULLS LAST) AS k
    FROM zpop) WHERE k = 1
)
SELECT h.token,
       '$' || printf('%.6f', h.price) AS price_text,
       printf('%.6f', h.deviation_from_peg) AS deviation_text,
       printf('%.4f', h.deviation_from_peg_pct) || '%' AS pct_text,
       printf('%.6f', z.rolling_mean_24h) AS mean_text,
       printf('%.6f', z.rolling_stddev_24h) AS stddev_text,
       printf('%.3f', z.zscore) AS zscore_text
FROM newest_health h LEFT JOIN newest_z z ON h.token = z.token"""


HOURLY_PRICE_BARS_SQL = """
WITH secs AS (
  SELECT token, "timestamp" AS s, avg(price) AS p FROM ticks WHERE price IS NOT NULL GROUP BY 1, 2
),
held AS (
  SELECT token, s, p, lead(s) OVER (PARTITION BY token ORDER BY s) AS nxt, min(s) OVER (PARTITION BY token) AS born FROM secs
),
hours AS (SELECT DISTINCT token, s // 3600 * 3600 AS h, born FROM held),
weights AS (
  SELECT a.token, a.h, a.born, sum(b.p * (least(coalesce(b.nxt, a.h + 3600), a.h + 3600) - greatest(b.s, a.h))) AS w
  FROM hours a JOIN held b ON a.token = b.token AND b.s < a.h + 3600 AND coalesce(b.nxt, a.h + 3600) > a.h
  GROUP BY 1, 2, 3
),
bars AS (
  SELECT token, s // 3600 * 3600 AS h, arg_min(p, s) AS open, max(p) AS high, min(p) AS low, arg_max(p, s) AS close,
         count(*) AS seconds
  FROM secs GROUP BY 1, 2
)
SELECT token, make_timestamp(h * 1000000) AS hour, open, high, low, close,
       w / (h + 3600 - greatest(h, born)) AS twap, seconds
FROM bars JOIN weights USING (token, h)"""


DEVIATION_PAGE_SQL = "WITH " + HEALTH_CTE + """,
head AS (SELECT * FROM health ORDER BY "timestamp" DESC, token, price DESC NULLS LAST LIMIT 1000),
slice AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, token, price DESC NULLS LAST) AS n, count(*) OVER () AS total
  FROM head WHERE token <> 'DAI'
),
newest AS (
  SELECT token, arg_min("timestamp", n) AS "timestamp", arg_min(price, n) FILTER (WHERE price IS NOT NULL) AS price,
         arg_min(deviation_from_peg, n) FILTER (WHERE price IS NOT NULL) AS deviation_from_peg,
         arg_min(deviation_from_peg_pct, n) FILTER (WHERE price IS NOT NULL) AS deviation_from_peg_pct,
         arg_min(peg_status, n) AS peg_status
  FROM slice GROUP BY token
)
SELECT 'current' AS section, CAST(row_number() OVER (ORDER BY token) AS INTEGER) AS position, "timestamp", token, price,
       deviation_from_peg, deviation_from_peg_pct, peg_status FROM newest
UNION ALL
SELECT 'series', CAST(total - n + 1 AS INTEGER), "timestamp", token, price, deviation_from_peg, deviation_from_peg_pct, peg_status FROM slice
UNION ALL
SELECT 'recent', CAST(n AS INTEGER), "timestamp", token, price, deviation_from_peg, deviation_from_peg_pct, peg_status FROM slice WHERE n <= 50"""


ZSCORE_PAGE_SQL = ZPOP_PREFIX + """,
head AS (SELECT * FROM zpop ORDER BY "timestamp" DESC, token, price DESC NULLS LAST LIMIT 5000),
slice AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, token, price DESC NULLS LAST) AS n FROM head WHERE token <> 'DAI'
),
cells AS (SELECT "timestamp", token, avg(zscore) AS zscore FROM slice GROUP BY "timestamp", token),
ends AS (SELECT min(zscore) AS lo, max(zscore) AS hi FROM slice),
binned AS (
  SELECT CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor(30.0 * (zscore - lo) / (hi - lo)) AS INTEGER) + 1, 30) END AS bin, lo, hi
  FROM slice, ends WHERE zscore IS NOT NULL
),
statuses AS (SELECT zscore_status, count(*) AS frequency FROM slice GROUP BY zscore_status)
SELECT 'cells' AS section, CAST(row_number() OVER (ORDER BY "timestamp", token) AS INTEGER) AS position, "timestamp", token,
       zscore, NULL AS zscore_status, NULL AS deviation_from_peg, NULL AS bin_start, NULL AS bin_end, NULL AS frequency FROM cells
UNION ALL
SELECT 'histogram', bin, NULL, NULL, NULL, NULL, NULL,
       any_value(lo + (bin - 1) * (hi - lo) / 30.0), any_value(lo + bin * (hi - lo) / 30.0), count(*) FROM binned GROUP BY bin
UNION ALL
SELECT 'status', CAST(row_number() OVER (ORDER BY frequency DESC, zscore_status) AS INTEGER), NULL, NULL, NULL,
       zscore_status, NULL, NULL, NULL, frequency FROM statuses
UNION ALL
SELECT 'recent', CAST(n AS INTEGER), "timestamp", token, zscore, zscore_status, deviation_from_peg, NULL, NULL, NULL
FROM slice WHERE n <= 100"""

ROUND_HISTORY_SQL = "WITH " + WATCHED_CTE + """,
valid AS (
  SELECT w.token_symbol AS token, CAST(r.round_id AS HUGEINT) AS round_id, r.polled_at, r.updated_at,
         CAST(r.answer AS DOUBLE) / pow(10.0, r.decimals) AS price
  FROM rounds r JOIN watched w ON lower(r.feed_address) = w.feed
  WHERE r.round_id IS NOT NULL AND """ + VALID_PRICE + """
),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY token, round_id ORDER BY polled_at DESC, price DESC) AS n FROM valid
),
seen AS (
  SELECT token, round_id, max(price) FILTER (WHERE n = 1) AS price, max(updated_at) AS updated_at,
         min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(DISTINCT polled_at) AS polls
  FROM newest GROUP BY token, round_id
),
linked AS (
  SELECT *, lag(round_id) OVER w AS previous, lag(price) OVER w AS previous_price
  FROM seen WINDOW w AS (PARTITION BY token ORDER BY round_id)
)
SELECT token, round_id, price, updated_at, first_seen, last_seen, polls, price - previous_price AS price_change,
       CASE WHEN round_id // 18446744073709551616 = previous // 18446744073709551616
            THEN round_id - previous - 1 END AS missed_rounds
FROM linked"""

CLEAN_TICK_HISTORY_SQL = """
SELECT "timestamp", upper(trim(token, ' ')) AS token, price, price - 1.0 AS deviation_from_1, min(loaded_at) AS loaded_at
FROM ticks WHERE isfinite(price) AND price > 0
GROUP BY "timestamp", upper(trim(token, ' ')), price"""

OUTLIER_BACKTEST_SQL = ZPOP_PREFIX + """,
secs AS (
  SELECT token, "timestamp" AS t, bool_or(peg_status = 'critical') AS critical
  FROM health WHERE price IS NOT NULL GROUP BY token, "timestamp"
),
outliers AS (SELECT DISTINCT token, "timestamp" AS t FROM zpop WHERE zscore_status = 'outlier'),
marked AS (SELECT *, coalesce(lag(critical) OVER (PARTITION BY token ORDER BY t), false) AS before FROM secs),
depegs AS (SELECT token, t FROM marked WHERE critical AND NOT before),
alarms AS (SELECT s.token, s.t FROM secs s JOIN outliers o ON s.token = o.token AND s.t = o.t WHERE NOT s.critical),
pairs AS (
  SELECT d.token, d.t AS depeg, a.t AS alarm
  FROM depegs d JOIN alarms a ON a.token = d.token AND a.t BETWEEN d.t - 86400 AND d.t - 1
),
leads AS (SELECT token, depeg, depeg - min(alarm) AS lead FROM pairs GROUP BY token, depeg)
SELECT token,
       (SELECT count(*) FROM depegs d WHERE d.token = k.token) AS depegs,
       (SELECT count(*) FROM leads l WHERE l.token = k.token) AS announced_depegs,
       (SELECT count(*) FROM alarms a WHERE a.token = k.token) AS alarms,
       (SELECT count(*) FROM alarms a WHERE a.token = k.token)
         - (SELECT count(DISTINCT alarm) FROM pairs p WHERE p.token = k.token) AS false_alarms,
       (SELECT avg(lead) FROM leads l WHERE l.token = k.token) AS mean_lead_seconds
FROM (SELECT DISTINCT token FROM secs) k"""

# The stored ticks and, after them, every valid reading.
CONTINUOUS_PEG_MONITOR_SQL = "WITH " + SNAPSHOT_CTE + """,
stored AS (
  SELECT "timestamp", token, price, loaded_at FROM ticks
  UNION ALL
  SELECT "timestamp", token_symbol, price, NULL FROM snap
),""" + ",".join([HEALTH_CTE.replace("FROM ticks", "FROM stored"), FRAME_CTE, ZSAMP_CTE]) + """
SELECT "timestamp", token, price, deviation_from_peg, rolling_mean_24h, rolling_stddev_24h, zscore, zscore_status
FROM zsamp"""

COMPACT_TICK_STORE_SQL = """
SELECT "timestamp", token, price, deviation_from_1, loaded_at,
       CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day
FROM ticks"""

DAILY_SCORE_ROLLUP_SQL = ZPOP_PREFIX + """
SELECT token, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, zscore_status,
       CAST(floor(4 * round(zscore, 9)) AS INTEGER) AS score_bin, count(*) AS ticks, avg(zscore) AS mean_zscore
FROM zpop GROUP BY ALL"""


RECENT_PRICE_TABLE_SQL = f"""
SELECT position AS "Position", time_text AS "Timestamp", token AS "Token", price AS "Price",
       deviation_from_peg_pct AS "Deviation %", peg_status AS "Status"
FROM ({RECENT_PRICES_SQL})"""

RECENT_ZSCORE_TABLE_SQL = f"""
SELECT position AS "Position", time_text AS "Timestamp", token AS "Token", zscore AS "Z-Score",
       zscore_status AS "Status", deviation_from_peg AS "Deviation"
FROM ({RECENT_ZSCORES_SQL})"""


def oracle_queries() -> dict[str, str]:
    """Expected-result SQL of every query whose result SQL can state exactly.

    Queries that stamp the current time (ingest runs, appends), whose JSON
    text depends on a number printer, or that decode wide integers are
    covered by tests of their own instead.
    """
    return {
        "peg_health": PEG_HEALTH_SQL,
        "rolling_mean": ROLLING_MEAN_SQL,
        "rolling_stddev_pop": ROLLING_STDDEV_POP_SQL,
        "rolling_stddev_samp": ROLLING_STDDEV_SAMP_SQL,
        "rolling_count": ROLLING_COUNT_SQL,
        "peg_zscore_population": PEG_ZSCORE_POPULATION_SQL,
        "peg_zscore_sample": PEG_ZSCORE_SAMPLE_SQL,
        "zscore_for_period": ZSCORE_FOR_PERIOD_SQL,
        "model_order": MODEL_ORDER_SQL,
        "read_rounds": READ_ROUNDS_SQL,
        "resolve_feeds": RESOLVE_FEEDS_SQL,
        "unresolved_tokens": UNRESOLVED_TOKENS_SQL,
        "rejected_readings": REJECTED_READINGS_SQL,
        "price_snapshot": PRICE_SNAPSHOT_SQL,
        "fetch_snapshot_to_csv": PRICE_SNAPSHOT_SQL,
        "conform_ticks": CONFORM_TICKS_SQL,
        "store_counts": STORE_COUNTS_SQL,
        "snapshot_summary": SNAPSHOT_SUMMARY_SQL,
        "load_report": LOAD_REPORT_SQL,
        "read_ticks": READ_TICKS_SQL,
        "init_store": READ_TICKS_SQL,
        "write_snapshot_csv": WRITE_SNAPSHOT_CSV_SQL,
        "stream_health_view": PEG_HEALTH_SQL,
        "materialize_zscore": PEG_ZSCORE_SAMPLE_SQL,
        "store_setup": PEG_ZSCORE_SAMPLE_SQL,
        "stream_zscore_refresh": PEG_ZSCORE_SAMPLE_SQL,
        "peg_models_build": PEG_ZSCORE_POPULATION_SQL,
        "snapshot_load_and_refresh": SNAPSHOT_LOAD_AND_REFRESH_SQL,
        "health_slice": HEALTH_SLICE_SQL,
        "chronological_health": CHRONOLOGICAL_HEALTH_SQL,
        "zscore_slice": ZSCORE_SLICE_SQL,
        "health_for_token": HEALTH_FOR_TOKEN_SQL,
        "current_health": CURRENT_HEALTH_SQL,
        "current_zscore": CURRENT_ZSCORE_SQL,
        "current_zscore_as_coded": CURRENT_ZSCORE_AS_CODED_SQL,
        "recent_prices": RECENT_PRICES_SQL,
        "recent_prices_as_coded": RECENT_PRICES_AS_CODED_SQL,
        "recent_zscores": RECENT_ZSCORES_SQL,
        "recent_price_table": RECENT_PRICE_TABLE_SQL,
        "recent_zscore_table": RECENT_ZSCORE_TABLE_SQL,
        "pivot_prices": PIVOT_PRICES_SQL,
        "pivot_deviations": PIVOT_DEVIATIONS_SQL,
        "cross_token_mean": CROSS_TOKEN_MEAN_SQL,
        "latest_per_token": LATEST_PER_TOKEN_SQL,
        "zscore_heatmap": ZSCORE_HEATMAP_SQL,
        "zscore_pivot": ZSCORE_PIVOT_SQL,
        "zscore_histogram": ZSCORE_HISTOGRAM_SQL,
        "status_counts": STATUS_COUNTS_SQL,
        "distinct_tokens": DISTINCT_TOKENS_SQL,
        "token_series": TOKEN_SERIES_SQL,
        "exclude_tokens": EXCLUDE_TOKENS_SQL,
        "epoch_to_datetime": EPOCH_TO_DATETIME_SQL,
        "format_time": FORMAT_TIME_SQL,
        "status_label": STATUS_LABEL_SQL,
        "daily_peg_summary": DAILY_PEG_SUMMARY_SQL,
        "feed_staleness": FEED_STALENESS_SQL,
        "depeg_episodes": DEPEG_EPISODES_SQL,
        "format_metrics": FORMAT_METRICS_SQL,
        "hourly_price_bars": HOURLY_PRICE_BARS_SQL,
        "deviation_page": DEVIATION_PAGE_SQL,
        "zscore_page": ZSCORE_PAGE_SQL,
        "round_history": ROUND_HISTORY_SQL,
        "clean_tick_history": CLEAN_TICK_HISTORY_SQL,
        "outlier_backtest": OUTLIER_BACKTEST_SQL,
        "continuous_peg_monitor": CONTINUOUS_PEG_MONITOR_SQL,
        "compact_tick_store": COMPACT_TICK_STORE_SQL,
        "daily_score_rollup": DAILY_SCORE_ROLLUP_SQL,
    }

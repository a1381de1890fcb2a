-- Runs of flagged readings at consecutive positions of a zone.
WITH trimmed AS (
    SELECT zone, value, ingested_at, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t
    FROM ride_counts
), typed AS (
    SELECT zone, value, ingested_at,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM trimmed
), winners AS (
    SELECT zone, ts, value, ingested_at,
           row_number() OVER (PARTITION BY zone, ts ORDER BY ingested_at DESC, value DESC) AS rn
    FROM typed
    WHERE ts IS NOT NULL AND value IS NOT NULL
), clean AS (
    SELECT zone, ts, value, ingested_at,
           CAST(row_number() OVER (PARTITION BY zone ORDER BY ts) - 1 AS BIGINT) AS pos
    FROM winners
    WHERE rn = 1
), features AS (
    SELECT zone, ts, value, ingested_at, pos, CAST(hour(ts) AS INTEGER) AS hours,
           CASE WHEN hour(ts) BETWEEN 1 AND 5 THEN 0 ELSE 1 END AS awake
    FROM clean
), moments AS (
    SELECT *, count(*) OVER (PARTITION BY zone) AS n,
           avg(value) OVER (PARTITION BY zone) AS m_v, stddev_pop(value) OVER (PARTITION BY zone) AS s_v,
           avg(hours) OVER (PARTITION BY zone) AS m_h, stddev_pop(hours) OVER (PARTITION BY zone) AS s_h,
           avg(awake) OVER (PARTITION BY zone) AS m_a, stddev_pop(awake) OVER (PARTITION BY zone) AS s_a
    FROM features
), std AS (
    SELECT zone, ts, pos, value, n,
           CASE WHEN s_v = 0 THEN 0.0 ELSE (value - m_v) / s_v END AS z_value,
           CASE WHEN s_h = 0 THEN 0.0 ELSE (hours - m_h) / s_h END AS z_hours,
           CASE WHEN s_a = 0 THEN 0.0 ELSE (awake - m_a) / s_a END AS z_awake
    FROM moments
), windowed AS (
    SELECT *, avg(z_value) OVER (PARTITION BY zone ORDER BY pos ROWS BETWEEN 51 PRECEDING AND 2 PRECEDING) AS ma
    FROM std
), scored AS (
    SELECT zone, ts, pos, value, ma AS forecast, abs(z_value - ma) AS error
    FROM windowed
    WHERE pos >= n - 1000 AND pos >= 51
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY error DESC, pos) AS rn,
           CAST(floor(count(*) OVER (PARTITION BY zone) * 0.01 + 1e-9) AS BIGINT) AS k,
           count(*) OVER (PARTITION BY zone) AS n_scored
    FROM scored
), thresholds AS (
    SELECT zone, max(n_scored) AS scored, max(k) AS k, max(CASE WHEN rn = k THEN error END) AS threshold
    FROM ranked GROUP BY zone
), flagged AS (
    SELECT s.zone, s.ts, s.pos, s.value, s.forecast, s.error,
           CASE WHEN s.error >= t.threshold THEN 1 ELSE 0 END AS flag
    FROM scored s JOIN thresholds t USING (zone)
), runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY zone ORDER BY pos) AS run FROM flagged WHERE flag = 1
)
SELECT zone, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(error) AS largest_error,
       arg_min(ts, (-error, ts)) AS peak_ts
FROM runs GROUP BY zone, run

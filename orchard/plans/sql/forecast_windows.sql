-- Training and test windows (50 readings ending 2 before the target) with targets.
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
)
SELECT zone, pos AS target_pos, ts AS target_ts,
       CASE WHEN pos >= n - 1000 THEN 'test' ELSE 'train' END AS split,
       x, z_value AS y
FROM (SELECT *, list([z_value, z_hours, z_awake]) OVER (PARTITION BY zone ORDER BY pos ROWS BETWEEN 51 PRECEDING AND 2 PRECEDING) AS x FROM std)
WHERE pos >= 51 AND (pos >= n - 1000 OR pos < n - 1000 - 50 - 1)

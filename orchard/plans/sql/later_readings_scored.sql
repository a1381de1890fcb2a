-- Each zone's last 1,000 readings, scored with the scaler and threshold of the readings before them.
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
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY zone) - 1000 AS first_new FROM clean
), scaler AS (
    SELECT zone, avg(value) AS m, stddev_pop(value) AS s, count(*) AS n
    FROM counted WHERE pos < first_new GROUP BY zone
), std AS (
    SELECT c.*, n, CASE WHEN s = 0 THEN 0.0 ELSE (value - m) / s END AS z FROM counted c LEFT JOIN scaler USING (zone)
), windowed AS (
    SELECT *, CASE WHEN pos >= 51 THEN avg(z) OVER (PARTITION BY zone ORDER BY pos ROWS BETWEEN 51 PRECEDING AND 2 PRECEDING) END AS forecast
    FROM std
), earlier AS (
    SELECT zone, pos, abs(z - forecast) AS error FROM windowed
    WHERE pos < first_new AND pos >= n - 1000 AND pos >= 51
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY error DESC) AS rn, count(*) OVER (PARTITION BY zone) AS scored
    FROM earlier
), thresholds AS (
    SELECT zone, max(CASE WHEN rn = floor(scored * 0.01 + 1e-9) THEN error END) AS threshold FROM ranked GROUP BY zone
)
SELECT zone, ts, pos, value, forecast, abs(z - forecast) AS error, threshold,
       CASE WHEN abs(z - forecast) >= threshold THEN 1 ELSE 0 END AS flag
FROM windowed LEFT JOIN thresholds USING (zone)
WHERE pos >= first_new

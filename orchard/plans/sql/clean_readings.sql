-- One clean row per zone and reading time, with its 0-based position in the zone.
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
)
SELECT zone, ts, value, ingested_at, pos FROM clean

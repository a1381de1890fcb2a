-- Awake and asleep value shares in ten bins spanning each zone's asleep values.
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
)
, edges0 AS (
    SELECT zone, CAST(min(value) AS DOUBLE) AS lo0, CAST(max(value) AS DOUBLE) AS hi0
    FROM features WHERE awake = 0 GROUP BY zone
), edges AS (
    SELECT zone,
           CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM edges0
), binned AS (
    SELECT f.zone, CASE WHEN f.awake = 0 THEN 'asleep' ELSE 'awake' END AS category,
           CASE WHEN f.value BETWEEN e.lo AND e.hi
                THEN least(10, CAST(floor(10 * (f.value - e.lo) / (e.hi - e.lo)) AS INTEGER) + 1) END AS bin
    FROM features f JOIN edges e USING (zone)
), totals AS (
    SELECT zone, category, count(*) AS total FROM binned GROUP BY zone, category
), bin_counts AS (
    SELECT zone, category, bin, count(*) AS cnt FROM binned WHERE bin IS NOT NULL GROUP BY zone, category, bin
), grid AS (
    SELECT e.zone, e.lo, e.hi, c.category, CAST(r.range AS INTEGER) AS bin
    FROM edges e, (VALUES ('asleep'), ('awake')) c(category), range(1, 11) r
)
SELECT g.zone, g.category, g.bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / 10) AS bin_low,
       g.lo + g.bin * ((g.hi - g.lo) / 10) AS bin_high,
       coalesce(b.cnt, 0) AS count,
       CAST(100 AS DOUBLE) * coalesce(b.cnt, 0) / nullif(t.total, 0) AS percent
FROM grid g
LEFT JOIN totals t USING (zone, category)
LEFT JOIN bin_counts b ON b.zone = g.zone AND b.category = g.category AND b.bin = g.bin

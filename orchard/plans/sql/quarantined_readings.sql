-- Distinct raw feed rows rejected by validation, with the first failed check as reason.
WITH checked AS (
    SELECT zone, timestamp, value, source_file, ingested_at,
           regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t
    FROM ride_counts
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                   THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM checked
)
SELECT DISTINCT zone, timestamp, value, source_file, ingested_at,
       CASE WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'null_value' END AS reason
FROM typed
WHERE ts IS NULL OR value IS NULL

-- Resolved validation loss curve of each run, with the 1-based step.
WITH resolved AS (
    SELECT run_id, phase, tag, iteration, value, wall_time, restarted FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, phase, tag, iteration
                                     ORDER BY wall_time DESC, CASE WHEN isnan(value) THEN 1 ELSE 0 END DESC, value DESC) AS rn,
               count(DISTINCT wall_time) OVER (PARTITION BY run_id, phase, tag, iteration) > 1 AS restarted
        FROM training_scalars
    ) WHERE rn = 1
)
SELECT run_id, iteration, CAST(row_number() OVER (PARTITION BY run_id ORDER BY iteration) AS INTEGER) AS step, value, wall_time
FROM resolved WHERE phase = 'validation' AND tag = 'Loss'

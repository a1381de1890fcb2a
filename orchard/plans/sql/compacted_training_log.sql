-- One value per run, phase, tag and iteration: latest wall time, then largest value (NaN largest).
WITH resolved AS (
    SELECT run_id, phase, tag, iteration, value, wall_time, restarted FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, phase, tag, iteration
                                     ORDER BY wall_time DESC, CASE WHEN isnan(value) THEN 1 ELSE 0 END DESC, value DESC) AS rn,
               count(DISTINCT wall_time) OVER (PARTITION BY run_id, phase, tag, iteration) > 1 AS restarted
        FROM training_scalars
    ) WHERE rn = 1
)
SELECT run_id, phase, tag, iteration, value, wall_time FROM resolved

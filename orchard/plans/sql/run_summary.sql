-- Progress, restarts, final training loss and best validation loss of each run.
WITH resolved AS (
    SELECT run_id, phase, tag, iteration, value, wall_time, restarted FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, phase, tag, iteration
                                     ORDER BY wall_time DESC, CASE WHEN isnan(value) THEN 1 ELSE 0 END DESC, value DESC) AS rn,
               count(DISTINCT wall_time) OVER (PARTITION BY run_id, phase, tag, iteration) > 1 AS restarted
        FROM training_scalars
    ) WHERE rn = 1
)
, per_run AS (
    SELECT run_id,
           max(CASE WHEN phase = 'train' AND tag = 'Loss' THEN iteration END) AS last_iteration,
           bool_or(restarted) AS restarted,
           min(CASE WHEN phase = 'validation' AND tag = 'Loss' AND NOT isnan(value) THEN value END) AS best_validation_loss,
           count(CASE WHEN phase = 'validation' AND tag = 'Loss' THEN 1 END) AS validation_points
    FROM resolved GROUP BY run_id
)
SELECT p.run_id, split_part(p.run_id, '-', 1) AS model, p.last_iteration,
       (SELECT r.value FROM resolved r WHERE r.run_id = p.run_id AND r.phase = 'train' AND r.tag = 'Loss' AND r.iteration = p.last_iteration) AS final_train_loss,
       p.restarted, p.best_validation_loss, p.validation_points
FROM per_run p

-- Sampled frames numbered 1, 2, ... per video by tick, timed at 5 frames per second.
WITH ticks AS (
    SELECT v.video_id, CAST(r.range AS INTEGER) AS tick,
           CAST(floor((40 + r.range) * CAST(v.fps AS DECIMAL(12, 4)) / 5) AS BIGINT) AS frame_no
    FROM videos v, range(0, 50) r
), sampled AS (
    SELECT DISTINCT t.video_id, t.tick, t.frame_no, f.image
    FROM ticks t JOIN video_frames f ON f.video_id = t.video_id AND f.frame_no = t.frame_no
    WHERE f.image.height > 0 AND f.image.width > 0
), numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY video_id ORDER BY tick) AS INTEGER) AS seq FROM sampled
)
SELECT video_id, seq, tick, frame_no, (seq - 1) / 5.0 AS t_out, image FROM numbered

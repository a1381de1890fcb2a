-- Seconds 8 to 18 of every video at 5 frames per second, from readable decoded frames.
WITH ticks AS (
    SELECT v.video_id, CAST(r.range AS INTEGER) AS tick, 8 + r.range / 5.0 AS t_sec,
           CAST(floor((40 + r.range) * CAST(v.fps AS DECIMAL(12, 4)) / 5) AS BIGINT) AS frame_no
    FROM videos v, range(0, 50) r
)
SELECT DISTINCT t.video_id, t.tick, CAST(t.t_sec AS DOUBLE) AS t_sec, t.frame_no, f.image
FROM ticks t JOIN video_frames f ON f.video_id = t.video_id AND f.frame_no = t.frame_no
WHERE f.image.height > 0 AND f.image.width > 0

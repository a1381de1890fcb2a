-- Per video: declared and present frames, gaps, repeats, unreadable frames, duration, window coverage.
WITH per_frame AS (
    SELECT video_id, frame_no, count(*) AS rows_,
           max(CASE WHEN image.height > 0 AND image.width > 0 THEN 1 ELSE 0 END) AS ok
    FROM video_frames GROUP BY video_id, frame_no
), meta AS (
    SELECT video_id, fps, n_frames,
           CAST(floor(8 * CAST(fps AS DECIMAL(12, 4))) AS BIGINT) AS lo,
           CAST(floor(18 * CAST(fps AS DECIMAL(12, 4))) AS BIGINT) AS hi
    FROM videos
), stats AS (
    SELECT p.video_id, count(*) AS frames, max(p.frame_no) AS max_frame_no,
           sum(p.rows_) - count(*) AS repeated_rows,
           count(*) FILTER (WHERE p.ok = 0) AS unreadable,
           count(*) FILTER (WHERE p.ok = 1 AND p.frame_no >= m.lo AND p.frame_no < m.hi) AS window_ok
    FROM per_frame p JOIN meta m USING (video_id) GROUP BY p.video_id
)
SELECT m.video_id, m.fps, m.n_frames AS declared, coalesce(s.frames, 0) AS frames, s.max_frame_no,
       coalesce(s.max_frame_no + 1 - s.frames, 0) AS missing,
       CAST(coalesce(s.repeated_rows, 0) AS BIGINT) AS repeated_rows, coalesce(s.unreadable, 0) AS unreadable,
       (s.max_frame_no + 1) / m.fps AS duration_sec,
       coalesce(s.window_ok, 0) = m.hi - m.lo AS covers_window
FROM meta m LEFT JOIN stats s USING (video_id)

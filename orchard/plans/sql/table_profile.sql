-- Row count and per-column type and non-null count of the eight raw tables.
SELECT 'ride_counts' AS table_name, 'zone' AS column_name, 'string' AS data_type, count(*) AS rows, count("zone") AS non_null FROM ride_counts
UNION ALL
SELECT 'ride_counts' AS table_name, 'timestamp' AS column_name, 'string' AS data_type, count(*) AS rows, count("timestamp") AS non_null FROM ride_counts
UNION ALL
SELECT 'ride_counts' AS table_name, 'value' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("value") AS non_null FROM ride_counts
UNION ALL
SELECT 'ride_counts' AS table_name, 'source_file' AS column_name, 'string' AS data_type, count(*) AS rows, count("source_file") AS non_null FROM ride_counts
UNION ALL
SELECT 'ride_counts' AS table_name, 'ingested_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count("ingested_at") AS non_null FROM ride_counts
UNION ALL
SELECT 'movie_ratings' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("user_id") AS non_null FROM movie_ratings
UNION ALL
SELECT 'movie_ratings' AS table_name, 'movie_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("movie_id") AS non_null FROM movie_ratings
UNION ALL
SELECT 'movie_ratings' AS table_name, 'rating' AS column_name, 'int' AS data_type, count(*) AS rows, count("rating") AS non_null FROM movie_ratings
UNION ALL
SELECT 'movie_ratings' AS table_name, 'rated_at' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("rated_at") AS non_null FROM movie_ratings
UNION ALL
SELECT 'movies' AS table_name, 'movie_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("movie_id") AS non_null FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'title' AS column_name, 'string' AS data_type, count(*) AS rows, count("title") AS non_null FROM movies
UNION ALL
SELECT 'movies' AS table_name, 'genres' AS column_name, 'string' AS data_type, count(*) AS rows, count("genres") AS non_null FROM movies
UNION ALL
SELECT 'photos' AS table_name, 'photo_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("photo_id") AS non_null FROM photos
UNION ALL
SELECT 'photos' AS table_name, 'image' AS column_name, 'struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>' AS data_type, count(*) AS rows, count("image") AS non_null FROM photos
UNION ALL
SELECT 'videos' AS table_name, 'video_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("video_id") AS non_null FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'uri' AS column_name, 'string' AS data_type, count(*) AS rows, count("uri") AS non_null FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'fps' AS column_name, 'double' AS data_type, count(*) AS rows, count("fps") AS non_null FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'width' AS column_name, 'int' AS data_type, count(*) AS rows, count("width") AS non_null FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'height' AS column_name, 'int' AS data_type, count(*) AS rows, count("height") AS non_null FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'n_frames' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("n_frames") AS non_null FROM videos
UNION ALL
SELECT 'videos' AS table_name, 'recorded_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count("recorded_at") AS non_null FROM videos
UNION ALL
SELECT 'video_frames' AS table_name, 'video_id' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("video_id") AS non_null FROM video_frames
UNION ALL
SELECT 'video_frames' AS table_name, 'frame_no' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("frame_no") AS non_null FROM video_frames
UNION ALL
SELECT 'video_frames' AS table_name, 'image' AS column_name, 'struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>' AS data_type, count(*) AS rows, count("image") AS non_null FROM video_frames
UNION ALL
SELECT 'object_classes' AS table_name, 'class_id' AS column_name, 'int' AS data_type, count(*) AS rows, count("class_id") AS non_null FROM object_classes
UNION ALL
SELECT 'object_classes' AS table_name, 'class_name' AS column_name, 'string' AS data_type, count(*) AS rows, count("class_name") AS non_null FROM object_classes
UNION ALL
SELECT 'training_scalars' AS table_name, 'run_id' AS column_name, 'string' AS data_type, count(*) AS rows, count("run_id") AS non_null FROM training_scalars
UNION ALL
SELECT 'training_scalars' AS table_name, 'phase' AS column_name, 'string' AS data_type, count(*) AS rows, count("phase") AS non_null FROM training_scalars
UNION ALL
SELECT 'training_scalars' AS table_name, 'tag' AS column_name, 'string' AS data_type, count(*) AS rows, count("tag") AS non_null FROM training_scalars
UNION ALL
SELECT 'training_scalars' AS table_name, 'iteration' AS column_name, 'bigint' AS data_type, count(*) AS rows, count("iteration") AS non_null FROM training_scalars
UNION ALL
SELECT 'training_scalars' AS table_name, 'value' AS column_name, 'double' AS data_type, count(*) AS rows, count("value") AS non_null FROM training_scalars
UNION ALL
SELECT 'training_scalars' AS table_name, 'wall_time' AS column_name, 'timestamp_ntz' AS data_type, count(*) AS rows, count("wall_time") AS non_null FROM training_scalars

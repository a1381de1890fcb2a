-- Photos kept by an md5 draw on seed 1 and photo id below 0.4.
SELECT photo_id, image.origin AS origin FROM photos
WHERE ('0x' || substr(md5('1:' || CAST(photo_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.4

-- Size, channels, buffer length and decodability of every photo.
SELECT photo_id, image.origin AS origin, regexp_extract(image.origin, '[^/]*$', 0) AS file_name,
       image.height AS height, image.width AS width, image.nChannels AS n_channels,
       CAST(octet_length(image.data) AS INTEGER) AS byte_length,
       coalesce(image.height > 0 AND image.width > 0 AND image.nChannels IN (1, 3, 4)
                AND octet_length(image.data) = image.height * image.width * image.nChannels, false) AS readable
FROM photos

-- Readable scene photos per scene label.
SELECT CASE WHEN contains(image.origin, 'bathroom') THEN 1.0
            WHEN contains(image.origin, 'bedroom') THEN 2.0
            WHEN contains(image.origin, 'house') THEN 3.0
            ELSE 4.0 END::DOUBLE AS label,
       count(*) AS n
FROM photos
WHERE contains(image.origin, '/data/scenes/')
  AND coalesce(image.height > 0 AND image.width > 0 AND image.nChannels IN (1, 3, 4)
               AND octet_length(image.data) = image.height * image.width * image.nChannels, false)
GROUP BY 1

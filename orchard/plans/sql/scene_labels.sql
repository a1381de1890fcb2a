-- Scene label of each scene photo from keywords in its path; the first match wins.
SELECT photo_id, image.origin AS origin,
       CASE WHEN contains(image.origin, 'bathroom') THEN 1.0
            WHEN contains(image.origin, 'bedroom') THEN 2.0
            WHEN contains(image.origin, 'house') THEN 3.0
            ELSE 4.0 END::DOUBLE AS label
FROM photos WHERE contains(image.origin, '/data/scenes/')

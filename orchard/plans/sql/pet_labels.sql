-- Pet file name from the path and its label: 1.0 for a lower-case cat prefix, else 2.0.
SELECT photo_id, origin, name,
       CASE WHEN name IS NULL THEN NULL WHEN starts_with(name, 'cat') THEN 1.0 ELSE 2.0 END::DOUBLE AS label
FROM (SELECT photo_id, image.origin AS origin,
             nullif(regexp_extract(image.origin, '(?i)(cat|dog)\.[0-9]*\.jpg', 0), '') AS name
      FROM photos)

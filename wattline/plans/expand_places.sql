-- One row per place of each source's ';' list, numbered from 0; hourly
-- sources drop empty items and split 'lat,lng,place'.
WITH items AS (
  SELECT s.id AS source_id, t.st_name, CAST(i.pos - 1 AS INT) AS pos, i.item
  FROM weather_sources s JOIN source_types t ON s.so_typeid = t.id,
       LATERAL (SELECT unnest(string_split(s.so_parameters, ';')) AS item,
                       generate_subscripts(string_split(s.so_parameters, ';'), 1) AS pos) i
)
SELECT source_id, pos, item,
       CASE WHEN st_name = 'hourly_forecast' THEN split_part(item, ',', 3) ELSE item END AS place,
       CASE WHEN st_name = 'hourly_forecast' THEN TRY_CAST(split_part(item, ',', 1) AS DOUBLE) END AS lat,
       CASE WHEN st_name = 'hourly_forecast' THEN TRY_CAST(split_part(item, ',', 2) AS DOUBLE) END AS lng
FROM items
WHERE st_name <> 'hourly_forecast' OR trim(item) <> ''

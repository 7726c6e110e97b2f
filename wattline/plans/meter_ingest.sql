-- Long measurement rows of the total readings: merged, melted, typed and placed.
WITH reg0 AS (
  SELECT node_id, min(e) AS e, first(n ORDER BY e, n) AS n,
         first(street ORDER BY e, n, street NULLS FIRST) AS street
  FROM (
    SELECT CASE WHEN length(node_id) < 9 THEN lpad(node_id, 9, '0') ELSE node_id END AS node_id,
           TRY_CAST(replace(xpos, ',', '.') AS DOUBLE) AS e,
           TRY_CAST(replace(ypos, ',', '.') AS DOUBLE) AS n,
           nullif(trim(street), '') AS street
    FROM meter_sites WHERE node_id <> '0')
  WHERE e IS NOT NULL AND n IS NOT NULL
  GROUP BY node_id
),
-- Inverse transverse Mercator on Bessel 1841 (central meridian 15 E, scale
-- 0.9999, false easting 500000, false northing -5000000), then a
-- position-vector Helmert shift to WGS84 and Bowring's formula.
g1 AS (SELECT *, e - 500000.0 AS x, (n + 5000000.0) / 0.9999 / 6366742.520369791 AS mu FROM reg0),
g2 AS (SELECT *, mu + 0.002511273242321781 * sin(2 * mu) + 3.678785854246945e-06 * sin(4 * mu) + 7.381011789501251e-09 * sin(6 * mu)
                 + 1.683256291024713e-11 * sin(8 * mu) AS phi1 FROM g1),
g3 AS (SELECT *, 0.006719218799174759 * pow(cos(phi1), 2) AS cc, pow(tan(phi1), 2) AS tt,
              6377397.155 / sqrt(1 - 0.006674372231802145 * pow(sin(phi1), 2)) AS n1,
              6334832.032517495 / pow(1 - 0.006674372231802145 * pow(sin(phi1), 2), 1.5) AS r1 FROM g2),
g4 AS (SELECT *, x / (n1 * 0.9999) AS d FROM g3),
g5 AS (SELECT *,
         phi1 - (n1 * tan(phi1) / r1) * (d * d / 2
           - (5 + 3 * tt + 10 * cc - 4 * cc * cc - 9 * 0.006719218799174759) * pow(d, 4) / 24
           + (61 + 90 * tt + 298 * cc + 45 * tt * tt - 252 * 0.006719218799174759 - 3 * cc * cc) * pow(d, 6) / 720) AS phi,
         radians(15.0) + (d - (1 + 2 * tt + cc) * pow(d, 3) / 6
           + (5 - 2 * cc + 28 * tt - 3 * cc * cc + 8 * 0.006719218799174759 + 24 * tt * tt) * pow(d, 5) / 120)
           / cos(phi1) AS lam
       FROM g4),
g6 AS (SELECT *, 6377397.155 / sqrt(1 - 0.006674372231802145 * pow(sin(phi), 2)) AS nu FROM g5),
g7 AS (SELECT *, nu * cos(phi) * cos(lam) AS gx, nu * cos(phi) * sin(lam) AS gy,
              nu * 0.9933256277681979 * sin(phi) AS gz FROM g6),
g8 AS (SELECT *, 409.545 + 1.000017919665 * (gx - (-5.3427868769809275e-05) * gy + (2.651499351492974e-05) * gz) AS wx,
              72.164 + 1.000017919665 * ((-5.3427868769809275e-05) * gx + gy - (1.4961141729157405e-05) * gz) AS wy,
              486.872 + 1.000017919665 * (-(2.651499351492974e-05) * gx + (1.4961141729157405e-05) * gy + gz) AS wz FROM g7),
g9 AS (SELECT *, sqrt(wx * wx + wy * wy) AS p,
              atan2(wz * 6378137.0, sqrt(wx * wx + wy * wy) * 6356752.314245179) AS th FROM g8),
reg AS (
  SELECT node_id,
         round(degrees(atan2(wz + 0.006739496742276434 * 6356752.314245179 * pow(sin(th), 3),
                             p - 0.0066943799901413165 * 6378137.0 * pow(cos(th), 3))), 5) AS lat,
         round(degrees(atan2(wy, wx)), 5) AS lng, street
  FROM g9
),
m AS (
  SELECT node_id, stamp,
         coalesce(arg_min(f1, seq) FILTER (WHERE f1 IS NOT NULL AND f1 <> 0), CASE WHEN bool_or(f1 = 0) THEN 0.0 END) AS f1,
         coalesce(arg_min(i1, seq) FILTER (WHERE i1 IS NOT NULL AND i1 <> 0), CASE WHEN bool_or(i1 = 0) THEN 0.0 END) AS i1,
         coalesce(arg_min(i2, seq) FILTER (WHERE i2 IS NOT NULL AND i2 <> 0), CASE WHEN bool_or(i2 = 0) THEN 0.0 END) AS i2,
         coalesce(arg_min(i3, seq) FILTER (WHERE i3 IS NOT NULL AND i3 <> 0), CASE WHEN bool_or(i3 = 0) THEN 0.0 END) AS i3,
         coalesce(arg_min(i4, seq) FILTER (WHERE i4 IS NOT NULL AND i4 <> 0), CASE WHEN bool_or(i4 = 0) THEN 0.0 END) AS i4,
         coalesce(arg_min(pc, seq) FILTER (WHERE pc IS NOT NULL AND pc <> 0), CASE WHEN bool_or(pc = 0) THEN 0.0 END) AS pc,
         coalesce(arg_min(pg, seq) FILTER (WHERE pg IS NOT NULL AND pg <> 0), CASE WHEN bool_or(pg = 0) THEN 0.0 END) AS pg,
         coalesce(arg_min(qc, seq) FILTER (WHERE qc IS NOT NULL AND qc <> 0), CASE WHEN bool_or(qc = 0) THEN 0.0 END) AS qc,
         coalesce(arg_min(qg, seq) FILTER (WHERE qg IS NOT NULL AND qg <> 0), CASE WHEN bool_or(qg = 0) THEN 0.0 END) AS qg,
         coalesce(arg_min(v1, seq) FILTER (WHERE v1 IS NOT NULL AND v1 <> 0), CASE WHEN bool_or(v1 = 0) THEN 0.0 END) AS v1,
         coalesce(arg_min(v2, seq) FILTER (WHERE v2 IS NOT NULL AND v2 <> 0), CASE WHEN bool_or(v2 = 0) THEN 0.0 END) AS v2,
         coalesce(arg_min(v3, seq) FILTER (WHERE v3 IS NOT NULL AND v3 <> 0), CASE WHEN bool_or(v3 = 0) THEN 0.0 END) AS v3
  FROM meter_readings GROUP BY node_id, stamp
),
long AS (UNPIVOT m ON f1, i1, i2, i3, i4, pc, pg, qc, qg, v1, v2, v3 INTO NAME channel VALUE value)
SELECT l.node_id || '-' || replace(c.phenomenon, ' ', '-') || '-' || l.channel AS sensor_id,
       l.node_id, l.channel, c.phenomenon, c.unit, to_timestamp(l.stamp) AS ts, l.value,
       coalesce(reg.lat, 0.0) AS lat, coalesce(reg.lng, 0.0) AS lng
FROM long l
JOIN (SELECT DISTINCT channel, phenomenon, unit FROM channel_catalog WHERE layout = 'total') c
  USING (channel)
LEFT JOIN reg ON reg.node_id = l.node_id
WHERE l.value IS NOT NULL

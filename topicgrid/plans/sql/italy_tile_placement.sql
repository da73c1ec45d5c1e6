-- Points of grid 2 placed by an explicit range join against the listed tile edges.
WITH spec AS (
  SELECT x0, y0, x1, y1, CAST(round(x0 * 100e0) AS BIGINT) AS X, CAST(round(y0 * 100e0) AS BIGINT) AS Y,
         CAST(round(size * 100e0) AS BIGINT) AS S
  FROM grid_specs WHERE grid_id = 2),
xe AS (SELECT k AS ix, CAST(X + k * S AS DOUBLE) / 100e0 AS lo FROM spec, range(0, 200000) t(k)
       WHERE CAST(X + k * S AS DOUBLE) / 100e0 < x1),
ye AS (SELECT k AS iy, CAST(Y + k * S AS DOUBLE) / 100e0 AS lo FROM spec, range(0, 200000) t(k)
       WHERE CAST(Y + k * S AS DOUBLE) / 100e0 < y1),
xc AS (SELECT ix, lo, lead(lo) OVER (ORDER BY ix) AS hi FROM xe),
yc AS (SELECT iy, lo, lead(lo) OVER (ORDER BY iy) AS hi FROM ye)
SELECT p.lat, p.lng, CAST(xc.ix AS INTEGER) AS ix, CAST(yc.iy AS INTEGER) AS iy, p.topics
FROM points p, spec
JOIN xc ON p.lng >= xc.lo AND ((xc.hi IS NOT NULL AND p.lng < xc.hi) OR (xc.hi IS NULL AND p.lng <= spec.x1))
JOIN yc ON p.lat >= yc.lo AND ((yc.hi IS NOT NULL AND p.lat < yc.hi) OR (yc.hi IS NULL AND p.lat <= spec.y1))
WHERE p.lat IS NOT NULL AND p.lng IS NOT NULL AND NOT isnan(p.lat) AND NOT isnan(p.lng)

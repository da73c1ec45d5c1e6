-- Validity and tile counts of every grid definition; tiles counted by listing edges.
WITH checked AS (
  SELECT *,
    CASE
      WHEN x0 IS NULL OR y0 IS NULL OR x1 IS NULL OR y1 IS NULL OR size IS NULL
        OR isnan(x0) OR isnan(y0) OR isnan(x1) OR isnan(y1) OR isnan(size) THEN 'missing'
      WHEN size <= 0 THEN 'bad_size'
      WHEN x0 >= x1 OR y0 >= y1 THEN 'empty_box'
      WHEN abs(x0 * 100e0 - round(x0 * 100e0)) > 1e-9 OR abs(y0 * 100e0 - round(y0 * 100e0)) > 1e-9
        OR abs(size * 100e0 - round(size * 100e0)) > 1e-9 THEN 'not_hundredths'
    END AS reason
  FROM grid_specs),
valid AS (
  SELECT grid_id, x1, y1, CAST(round(x0 * 100e0) AS BIGINT) AS X, CAST(round(y0 * 100e0) AS BIGINT) AS Y,
         CAST(round(size * 100e0) AS BIGINT) AS S
  FROM checked WHERE reason IS NULL),
counts AS (
  SELECT grid_id,
    (SELECT count(*) FROM range(0, 200000) t(k) WHERE CAST(X + k * S AS DOUBLE) / 100e0 < x1) AS nx,
    (SELECT count(*) FROM range(0, 200000) t(k) WHERE CAST(Y + k * S AS DOUBLE) / 100e0 < y1) AS ny
  FROM valid)
SELECT c.grid_id, c.reason IS NULL AS valid, c.reason,
       CAST(n.nx AS INTEGER) AS nx, CAST(n.ny AS INTEGER) AS ny, CAST(n.nx * n.ny AS BIGINT) AS tiles
FROM checked c LEFT JOIN counts n USING (grid_id)

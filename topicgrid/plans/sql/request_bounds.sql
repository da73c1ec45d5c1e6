-- Parsed bounds and status of every logged area request.
WITH trimmed AS (
  SELECT request_id, grid_id,
    regexp_replace(x0, '^\s+|\s+$', '', 'g') AS a, regexp_replace(y0, '^\s+|\s+$', '', 'g') AS b,
    regexp_replace(x1, '^\s+|\s+$', '', 'g') AS c, regexp_replace(y1, '^\s+|\s+$', '', 'g') AS d
  FROM area_requests),
parsed AS (
  SELECT request_id, grid_id,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(a AS DOUBLE)) THEN TRY_CAST(a AS DOUBLE) END AS x0,
    CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(b AS DOUBLE)) THEN TRY_CAST(b AS DOUBLE) END AS y0,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(c AS DOUBLE)) THEN TRY_CAST(c AS DOUBLE) END AS x1,
    CASE WHEN regexp_full_match(d, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(d AS DOUBLE)) THEN TRY_CAST(d AS DOUBLE) END AS y1
  FROM trimmed)
SELECT request_id, grid_id, x0, y0, x1, y1,
  CASE WHEN x0 IS NULL OR y0 IS NULL OR x1 IS NULL OR y1 IS NULL THEN 'bad_bounds'
       WHEN x0 > x1 OR y0 > y1 THEN 'inverted' ELSE 'ok' END AS status
FROM parsed

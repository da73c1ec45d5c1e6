"""Independent SQL statements (DuckDB dialect) of what several jobs return.

The SQL runs over views named like the input tables. Tile placement in
these statements is an explicit range join against listed edges, so it
checks the index arithmetic of the jobs independently.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The statement in ``sql/<name>.sql``."""
    return resources.files("topicgrid.plans").joinpath(f"sql/{name}.sql").read_text()


def _over(inner: str, outer: str) -> str:
    return f"WITH w AS (\n{inner}\n)\n{outer}"


def italy_main_topics_sql() -> str:
    """Heaviest keyword per tile of grid 2, ties to the smaller keyword."""
    return _over(sql_text("italy_tile_weights"), """
SELECT ix, iy, keyword, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY ix, iy ORDER BY weight DESC, keyword) AS rn FROM w)
WHERE rn = 1""")


def trentino_ranked_sql() -> str:
    """Ranked keywords above 4 of the box 10, 45, 12, 47 (tiles 1..2 x 9..10) on grid 2."""
    return _over(sql_text("italy_tile_weights"), """
, area AS (
  SELECT keyword, CAST(round(sum(CAST(CAST(weight AS VARCHAR) AS DECIMAL(38, 18))), 2) AS DOUBLE) AS weight
  FROM w WHERE ix BETWEEN 1 AND 2 AND iy BETWEEN 9 AND 10 GROUP BY keyword)
SELECT keyword, weight, CAST(row_number() OVER (ORDER BY weight DESC, keyword) AS INTEGER) AS rank
FROM area WHERE weight > 4""")


def italy_placement_sql() -> str:
    return _over(sql_text("italy_tile_placement"), "SELECT lat, lng, ix, iy FROM w")


def grid_tiles_sql() -> str:
    """Every tile of every usable grid with its clipped bounds."""
    return _over(sql_text("grid_validity"), """
, spec AS (
  SELECT g.grid_id, g.x1, g.y1, CAST(round(g.x0 * 100e0) AS BIGINT) AS X, CAST(round(g.y0 * 100e0) AS BIGINT) AS Y,
         CAST(round(g.size * 100e0) AS BIGINT) AS S, w.nx, w.ny
  FROM grid_specs g JOIN w USING (grid_id) WHERE w.valid)
SELECT grid_id, CAST(i AS INTEGER) AS ix, CAST(j AS INTEGER) AS iy,
       CAST(X + i * S AS DOUBLE) / 100e0 AS x0, CAST(Y + j * S AS DOUBLE) / 100e0 AS y0,
       least(CAST(X + (i + 1) * S AS DOUBLE) / 100e0, x1) AS x1,
       least(CAST(Y + (j + 1) * S AS DOUBLE) / 100e0, y1) AS y1
FROM spec, range(0, nx) a(i), range(0, ny) b(j)""")


def italy_tile_load_sql() -> str:
    """Points, usable entries and exact rounded weight per occupied tile of grid 2."""
    return _over(sql_text("italy_tile_placement"), """
, e AS (SELECT ix, iy, unnest(topics) AS t FROM w),
ok AS (SELECT ix, iy, count(*) AS entries,
              round(sum(CAST(CAST(t.weight AS VARCHAR) AS DECIMAL(38, 18))), 2) AS weight
       FROM e WHERE t IS NOT NULL AND t.keyword IS NOT NULL AND t.weight IS NOT NULL GROUP BY ix, iy),
p AS (SELECT ix, iy, count(*) AS points FROM w GROUP BY ix, iy)
SELECT p.ix, p.iy, CAST(p.points AS BIGINT) AS points, CAST(coalesce(ok.entries, 0) AS BIGINT) AS entries,
       CAST(coalesce(ok.weight, 0) AS DOUBLE) AS weight
FROM p LEFT JOIN ok USING (ix, iy)""")


def oracle_queries() -> dict[str, str]:
    """Query name to its SQL statement."""
    return {
        "validate_grid_specs": sql_text("grid_validity"),
        "parse_area_requests": sql_text("request_bounds"),
        "assign_tiles": italy_placement_sql(),
        "tile_topic_weights": sql_text("italy_tile_weights"),
        "tile_main_topic": italy_main_topics_sql(),
        "keyword_totals": sql_text("keyword_sums"),
        "explode_topics": sql_text("topic_entries"),
        "italy_trentino_topics": trentino_ranked_sql(),
        "make_grid": grid_tiles_sql(),
        "tile_point_counts": italy_tile_load_sql(),
    }

-- Per keyword over all points: rows holding it, entries and exact rounded weight.
WITH rows_ AS (SELECT row_number() OVER () AS r, topics FROM points),
entries AS (SELECT r, unnest(topics) AS t FROM rows_)
SELECT t.keyword AS keyword, CAST(count(DISTINCT r) AS BIGINT) AS points, CAST(count(*) AS BIGINT) AS entries,
       CAST(round(sum(CAST(CAST(t.weight AS VARCHAR) AS DECIMAL(38, 18))), 2) AS DOUBLE) AS weight
FROM entries
WHERE t IS NOT NULL AND t.keyword IS NOT NULL AND t.weight IS NOT NULL
GROUP BY t.keyword

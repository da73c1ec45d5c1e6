-- Every usable topic entry of every point.
WITH entries AS (SELECT lat, lng, unnest(topics) AS t FROM points)
SELECT lat, lng, t.keyword AS keyword, t.weight AS weight
FROM entries
WHERE t IS NOT NULL AND t.keyword IS NOT NULL AND t.weight IS NOT NULL

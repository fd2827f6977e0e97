-- Matches and goals per referee over finished current fixtures.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1)
SELECT fixture.referee AS referee, count(*) AS matches,
       sum(coalesce(goals.home, 0) + coalesce(goals.away, 0))::BIGINT AS goals,
       sum(coalesce(goals.home, 0) + coalesce(goals.away, 0)) / count(*) AS avg_goals
FROM cur
WHERE fixture.status.short IN ('FT', 'AET', 'PEN') AND fixture.referee IS NOT NULL
GROUP BY ALL

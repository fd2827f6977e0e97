-- Share of finished current fixtures that have a non-empty statistics response.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND fixture.status.short IN ('FT', 'AET', 'PEN')),
covered AS (SELECT DISTINCT fixture_id FROM player_stat_feed WHERE len(stats) > 0)
SELECT league.id AS league_id, league.season AS season, count(*) AS finished,
       count(c.fixture_id) AS with_stats, (count(c.fixture_id) / count(*))::DOUBLE AS coverage
FROM cur LEFT JOIN covered c ON c.fixture_id = cur.fixture.id
GROUP BY ALL

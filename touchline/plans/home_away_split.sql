-- Played matches per team, season and side.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1),
sides AS (
  SELECT teams.home.id AS team_id, league.season AS season, 'home' AS side,
         goals.home AS gf, goals.away AS ga FROM cur
  UNION ALL
  SELECT teams.away.id, league.season, 'away', goals.away, goals.home FROM cur)
SELECT team_id, season, side, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL
GROUP BY ALL

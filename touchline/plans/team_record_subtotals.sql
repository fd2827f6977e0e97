-- Records of every team by competition, season and side, with every subtotal.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1),
sides AS (
  SELECT 'home' AS side, teams.home.id AS team_id, league.id AS league_id, league.season AS season,
         goals.home AS gf, goals.away AS ga FROM cur
  UNION ALL
  SELECT 'away', teams.away.id, league.id, league.season, goals.away, goals.home FROM cur)
SELECT team_id, league_id, season, side, grouping(league_id, season, side)::INT AS totalled, count(*) AS played,
       count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws, count(*) FILTER (WHERE gf < ga) AS losses,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL
GROUP BY GROUPING SETS ((team_id, league_id, season, side), (team_id, league_id, season), (team_id, league_id, side), (team_id, league_id),
                        (team_id, season, side), (team_id, season), (team_id, side), (team_id))

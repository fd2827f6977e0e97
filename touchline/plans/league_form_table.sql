-- League tables over each team's latest five final matches per competition and season.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND fixture.status.short IN ('FT', 'AET', 'PEN', 'AWD')
    AND goals.home IS NOT NULL AND goals.away IS NOT NULL),
sides AS (
  SELECT league.id AS league_id, league.season AS season, teams.home.id AS team_id, fixture.id AS fid,
         fixture.timestamp AS ts, goals.home AS gf, goals.away AS ga FROM cur
  UNION ALL
  SELECT league.id, league.season, teams.away.id, fixture.id, fixture.timestamp, goals.away, goals.home FROM cur),
recent AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_id, season, team_id ORDER BY ts DESC, fid DESC) AS k
                 FROM sides) WHERE k <= 5),
t AS (
  SELECT league_id, season, team_id, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf = ga) AS draws,
         count(*) FILTER (WHERE gf < ga) AS losses, sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
  FROM recent GROUP BY ALL)
SELECT *, goals_for - goals_against AS goal_diff, wins * 3 + draws AS points,
       row_number() OVER (PARTITION BY league_id, season
                          ORDER BY wins * 3 + draws DESC, goals_for - goals_against DESC,
                                   goals_for DESC, team_id)::INTEGER AS rank
FROM t

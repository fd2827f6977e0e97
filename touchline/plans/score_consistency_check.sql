-- FT fixtures whose score per side disagrees with the goals of that side's player lines.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND fixture.status.short = 'FT'),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed) WHERE rn = 1 AND len(stats) > 0),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
block_goals AS (
  SELECT fixture_id, team_id, player_goals FROM (
    SELECT fixture_id, b.team.id AS team_id, bi,
           coalesce(list_sum(list_transform(b.players, lambda x: coalesce(x.statistics[1].goals.total, 0))), 0)::BIGINT AS player_goals,
           row_number() OVER (PARTITION BY fixture_id, b.team.id ORDER BY bi) AS r
    FROM blocks) WHERE r = 1),
sides AS (
  SELECT fixture.id AS fixture_id, teams.home.id AS team_id, goals.home AS team_goals FROM cur
  WHERE fixture.id IN (SELECT fixture_id FROM resp)
  UNION ALL
  SELECT fixture.id, teams.away.id, goals.away FROM cur WHERE fixture.id IN (SELECT fixture_id FROM resp))
SELECT s.fixture_id, s.team_id, s.team_goals, g.player_goals
FROM sides s LEFT JOIN block_goals g ON g.fixture_id = s.fixture_id AND g.team_id = s.team_id
WHERE g.player_goals IS NULL OR s.team_goals IS DISTINCT FROM g.player_goals

-- Saves and clean sheets per goalkeeper of team 77, one row per series.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed WHERE fixture_id IN (SELECT fixture.id FROM cur)) WHERE rn = 1),
blocks AS (SELECT fixture_id, request_seq, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, request_seq, bi, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p
          FROM blocks WHERE b.team.id = 77),
facts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) AS rn
                 FROM lines WHERE len(p.statistics) > 0 AND upper(p.statistics[1].games.position) = 'G'
                   AND p.player.id IS NOT NULL) WHERE rn = 1),
squad_parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"players":[{"id":"BIGINT","name":"VARCHAR"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
squad_els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM squad_parsed),
squad_el AS (SELECT * FROM squad_els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
squad_p AS (SELECT generate_subscripts(e.players, 1) AS lp, unnest(e.players) AS p FROM squad_el),
squad AS (
  SELECT p.id AS player_id, p.name AS full_name
  FROM (SELECT *, row_number() OVER (PARTITION BY p.id ORDER BY lp) AS r FROM squad_p WHERE p.id IS NOT NULL) WHERE r = 1),
extra AS (
  SELECT p.player.id AS player_id, p.player.name AS full_name
  FROM (SELECT *, row_number() OVER (PARTITION BY p.player.id ORDER BY request_seq, bi, pi) AS r FROM lines
        WHERE p.player.id IS NOT NULL AND p.player.id NOT IN (SELECT player_id FROM squad)) WHERE r = 1),
players AS (SELECT * FROM squad UNION ALL SELECT * FROM extra),
board AS (
SELECT pl.full_name, count(DISTINCT f.fixture_id) AS matches_played,
       sum(f.p.statistics[1].goals.saves)::BIGINT AS total_saves,
       sum(f.p.statistics[1].goals.conceded)::BIGINT AS goals_conceded,
       count(*) FILTER (WHERE coalesce(f.p.statistics[1].goals.conceded, 0) = 0
                          AND coalesce(f.p.statistics[1].games.minutes, 0) > 0) AS clean_sheets
FROM facts f JOIN players pl ON pl.player_id = f.p.player.id
GROUP BY ALL)
SELECT full_name, 'total_saves' AS variable, total_saves AS value FROM board
UNION ALL
SELECT full_name, 'clean_sheets', clean_sheets FROM board

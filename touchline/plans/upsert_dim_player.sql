-- Player dimension after the weekly batches: each player from the last week that built it.
WITH f AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM fixture_feed),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM f)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
s AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM player_stat_feed),
resp AS (
  SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY s.wk, s.fixture_id
                                              ORDER BY s.fetched_at DESC, s.request_seq DESC) AS rn
                 FROM s JOIN cur c ON c.wk = s.wk AND c.fixture.id = s.fixture_id) WHERE rn = 1),
blocks AS (SELECT wk, fixture_id, request_seq, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT wk, fixture_id, request_seq, bi, b.team.id AS team_id, generate_subscripts(b.players, 1) AS pi,
                 unnest(b.players) AS p FROM blocks WHERE b.team.id = 77),
squad_parsed AS (
  SELECT date_trunc('week', called_at AT TIME ZONE 'UTC') AS wk, request_seq,
         from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"players":[{"id":"BIGINT","name":"VARCHAR","position":"VARCHAR"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
squad_els AS (SELECT wk, request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM squad_parsed),
squad_el AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk ORDER BY request_seq DESC, pos) AS k
                            FROM squad_els WHERE e.team.id = 77) WHERE k = 1),
squad_p AS (SELECT wk, e.team.id AS team_id, generate_subscripts(e.players, 1) AS lp, unnest(e.players) AS p FROM squad_el),
squad AS (
  SELECT wk, p.id AS player_id, team_id, p.name AS full_name, p.position AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY wk, p.id ORDER BY lp) AS r FROM squad_p WHERE p.id IS NOT NULL)
  WHERE r = 1),
extra AS (
  SELECT l.wk, l.p.player.id AS player_id, l.team_id, l.p.player.name AS full_name,
         l.p.statistics[1].games.position AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY wk, p.player.id ORDER BY request_seq, bi, pi) AS r
        FROM lines WHERE p.player.id IS NOT NULL) l
  WHERE l.r = 1 AND NOT EXISTS (SELECT 1 FROM squad q WHERE q.wk = l.wk AND q.player_id = l.p.player.id)),
batch AS (SELECT * FROM squad UNION ALL SELECT * FROM extra)
SELECT player_id, team_id, full_name, position, NULL::VARCHAR AS nationality, NULL::DATE AS birth_date,
       NULL::INTEGER AS height_cm, NULL::INTEGER AS weight_kg
FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY wk DESC) AS lk FROM batch) WHERE lk = 1

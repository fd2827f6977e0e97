-- Player lines with the version of the player that was valid at kick-off.
WITH calls AS (
  SELECT request_seq, called_at, from_json(json_extract(body, '$.response'),
         '[{"team": {"id": "BIGINT"}, "players": [{"id": "BIGINT", "name": "VARCHAR", "position": "VARCHAR"}]}]') AS els
  FROM api_responses WHERE status_code = 200 AND endpoint = 'players/squads' AND body IS NOT NULL),
elements AS (SELECT request_seq, called_at, generate_subscripts(els, 1) AS ei, unnest(els) AS el FROM calls),
listed AS (
  SELECT request_seq, called_at, ei, el.team.id AS team_id, generate_subscripts(el.players, 1) AS pi, unnest(el.players) AS p
  FROM elements),
listings AS (
  SELECT p.id AS player_id, request_seq, called_at, team_id, p.name AS full_name, p.position AS "position"
  FROM (SELECT *, row_number() OVER (PARTITION BY p.id, request_seq ORDER BY ei, pi) AS rn FROM listed WHERE p.id IS NOT NULL)
  WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(request_seq) OVER w IS NOT NULL AND lag(team_id) OVER w IS NOT DISTINCT FROM team_id
                  AND lag(full_name) OVER w IS NOT DISTINCT FROM full_name
                  AND lag("position") OVER w IS NOT DISTINCT FROM "position" THEN 0 ELSE 1 END AS new
  FROM listings WINDOW w AS (PARTITION BY player_id ORDER BY request_seq)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY player_id ORDER BY request_seq)::INT AS version FROM marked),
versions AS (
  SELECT player_id, version, any_value(team_id) AS team_id, any_value(full_name) AS full_name, any_value("position") AS "position",
         min(called_at) AS valid_from, count(*) AS listings
  FROM numbered GROUP BY player_id, version),
history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY player_id ORDER BY version) AS valid_to FROM versions),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed) WHERE rn = 1),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed) WHERE rn = 1),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, bi, b.team.id AS team_id, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p FROM blocks),
firsts AS (
  SELECT * FROM (SELECT fixture_id, team_id, p.player.id AS player_id, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) AS rn
                 FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL) WHERE rn = 1),
timed AS (
  SELECT fixture_id, player_id, to_timestamp(fixture.timestamp) AS kickoff, team_id AS line_team_id
  FROM firsts JOIN cur ON cur.fixture.id = fixture_id)
SELECT t.fixture_id, t.player_id, kickoff, line_team_id, version, team_id AS club_id, full_name, "position"
FROM timed t LEFT JOIN history h ON h.player_id = t.player_id AND valid_from <= kickoff AND (valid_to IS NULL OR kickoff < valid_to)
QUALIFY row_number() OVER (PARTITION BY t.fixture_id, t.player_id ORDER BY version DESC) = 1

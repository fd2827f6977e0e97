-- Versions of each squad player: a new one at every listing whose club, name or position differs from the one before.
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
  FROM numbered GROUP BY player_id, version)
SELECT player_id, version, team_id, full_name, "position", valid_from,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY version) AS valid_to, listings
FROM versions

-- Players of each team's latest successful squad element, first entry per player id.
WITH parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"players":[{"id":"BIGINT","name":"VARCHAR","age":"INTEGER","number":"INTEGER","position":"VARCHAR"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM parsed),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY e.team.id ORDER BY request_seq DESC, pos) AS rn
                 FROM els WHERE e.team.id IS NOT NULL) WHERE rn = 1),
players AS (
  SELECT e.team.id AS team_id, generate_subscripts(e.players, 1) - 1 AS list_position, unnest(e.players) AS p
  FROM latest),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_id, p.id ORDER BY list_position) AS rn
                 FROM players WHERE p.id IS NOT NULL) WHERE rn = 1)
SELECT team_id, p.id AS player_id, p.name AS name, p.position AS position, p.number AS number, p.age AS age,
       list_position::INTEGER AS list_position
FROM firsts

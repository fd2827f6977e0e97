-- Players listed under two or more teams, with the first and last team listing them.
WITH parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"players":[{"id":"BIGINT"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM parsed),
players AS (SELECT request_seq, pos, e.team.id AS team_id, generate_subscripts(e.players, 1) AS lp,
                   unnest(e.players) AS p FROM els)
SELECT p.id AS player_id, count(DISTINCT team_id) AS teams,
       arg_min(team_id, (request_seq, pos, lp)) AS first_team,
       arg_max(team_id, (request_seq, pos, lp)) AS last_team
FROM players WHERE p.id IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT team_id) >= 2

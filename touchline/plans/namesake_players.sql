-- Trimmed squad names used by two or more player ids.
WITH parsed AS (
  SELECT from_json(body, '{"errors":"JSON","response":[{"players":[{"id":"BIGINT","name":"VARCHAR"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
els AS (SELECT unnest(j.response) AS e FROM parsed),
players AS (SELECT unnest(e.players) AS p FROM els)
SELECT regexp_replace(p.name, '^\s+|\s+$', '', 'g') AS name, count(DISTINCT p.id) AS player_ids
FROM players WHERE p.name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT p.id) >= 2

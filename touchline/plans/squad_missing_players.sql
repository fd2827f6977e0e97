-- Team 77's players in current match statistics who are not in its latest squad.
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
squad_parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"team":{"id":"BIGINT"},"players":[{"id":"BIGINT"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
squad_els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM squad_parsed),
squad_el AS (SELECT * FROM squad_els WHERE e.team.id = 77 ORDER BY request_seq DESC, pos LIMIT 1),
squad AS (SELECT unnest(e.players).id AS player_id FROM squad_el)
SELECT p.player.id AS player_id, arg_min(p.player.name, (request_seq, bi, pi)) AS name,
       count(DISTINCT fixture_id) AS matches
FROM lines WHERE p.player.id IS NOT NULL
  AND p.player.id NOT IN (SELECT player_id FROM squad WHERE player_id IS NOT NULL)
GROUP BY ALL

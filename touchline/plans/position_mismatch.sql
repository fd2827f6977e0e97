-- Statistics lines whose position code differs from the player's latest squad position.
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM player_stat_feed),
b AS (SELECT request_seq, generate_subscripts(stats, 1) - 1 AS block_index, unnest(stats) AS blk FROM r),
l AS (SELECT request_seq, block_index, generate_subscripts(blk.players, 1) - 1 AS player_index,
             unnest(blk.players) AS p FROM b),
squad_parsed AS (
  SELECT request_seq, from_json(body, '{"errors":"JSON","response":[{"players":[{"id":"BIGINT","position":"VARCHAR"}]}]}') AS j
  FROM api_responses WHERE status_code = 200 AND body IS NOT NULL AND endpoint = 'players/squads'),
els AS (SELECT request_seq, generate_subscripts(j.response, 1) AS pos, unnest(j.response) AS e FROM squad_parsed),
sp AS (SELECT request_seq, pos, generate_subscripts(e.players, 1) AS lp, unnest(e.players) AS p FROM els),
latest AS (
  SELECT p.id AS player_id, p.position AS squad_position,
         CASE p.position WHEN 'Goalkeeper' THEN 'G' WHEN 'Defender' THEN 'D' WHEN 'Midfielder' THEN 'M'
                         WHEN 'Attacker' THEN 'F' END AS code
  FROM (SELECT *, row_number() OVER (PARTITION BY p.id ORDER BY request_seq DESC, pos, lp) AS k
        FROM sp WHERE p.id IS NOT NULL) WHERE k = 1)
SELECT l.request_seq, l.block_index::INTEGER AS block_index, l.player_index::INTEGER AS player_index,
       l.p.player.id AS player_id, l.p.statistics[1].games.position AS line_position, s.squad_position
FROM l JOIN latest s ON s.player_id = l.p.player.id
WHERE len(l.p.statistics) > 0 AND s.code IS NOT NULL
  AND upper(trim(l.p.statistics[1].games.position)) IS NOT NULL
  AND upper(trim(l.p.statistics[1].games.position)) <> s.code

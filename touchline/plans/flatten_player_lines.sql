-- One row per listed player of every statistics response, landed copies once.
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM player_stat_feed),
b AS (SELECT request_seq, fixture_id, unnest(range(len(stats))) AS block_index, stats FROM r),
p AS (SELECT request_seq, fixture_id, block_index, stats[block_index + 1] AS block,
             unnest(range(len(stats[block_index + 1].players))) AS player_index FROM b)
SELECT request_seq, block_index::INTEGER AS block_index, player_index::INTEGER AS player_index,
       fixture_id, block.team.id AS team_id, block.players[player_index + 1].player.id AS player_id,
       block.players[player_index + 1].player.name AS player_name,
       len(block.players[player_index + 1].statistics) > 0 AS has_stats,
       block.players[player_index + 1].statistics[1].games.position AS position,
       block.players[player_index + 1].statistics[1].games.minutes AS minutes,
       block.players[player_index + 1].statistics[1].games.rating AS rating,
       block.players[player_index + 1].statistics[1].goals.total AS goals,
       block.players[player_index + 1].statistics[1].goals.assists AS assists,
       block.players[player_index + 1].statistics[1].goals.saves AS saves,
       block.players[player_index + 1].statistics[1].goals.conceded AS conceded,
       block.players[player_index + 1].statistics[1].cards.yellow AS yellow,
       block.players[player_index + 1].statistics[1].cards.red AS red
FROM p

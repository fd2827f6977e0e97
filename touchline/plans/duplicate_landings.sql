-- Rows, distinct rows and landed copies per landed table.
SELECT 'api_responses' AS table_name, (SELECT count(*) FROM api_responses) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM api_responses)) AS distinct_rows,
       (SELECT count(*) FROM api_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_responses)) AS extra
UNION ALL
SELECT 'fixture_feed', (SELECT count(*) FROM fixture_feed),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fixture_feed)),
       (SELECT count(*) FROM fixture_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fixture_feed))
UNION ALL
SELECT 'player_stat_feed', (SELECT count(*) FROM player_stat_feed),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM player_stat_feed)),
       (SELECT count(*) FROM player_stat_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_stat_feed))

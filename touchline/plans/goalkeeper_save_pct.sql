-- Save percentage per goalkeeper over each fixture's current statistics.
WITH resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed) WHERE rn = 1),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, bi, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p FROM blocks),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) AS rn
                 FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL) WHERE rn = 1),
t AS (
  SELECT p.player.id AS player_id, count(*) AS matches,
         coalesce(sum(p.statistics[1].goals.saves), 0)::BIGINT AS saves,
         coalesce(sum(p.statistics[1].goals.conceded), 0)::BIGINT AS conceded
  FROM firsts WHERE upper(trim(p.statistics[1].games.position)) = 'G' GROUP BY ALL)
SELECT *, CASE WHEN saves + conceded > 0 THEN saves * 100.0 / (saves + conceded) END::DOUBLE AS save_pct FROM t

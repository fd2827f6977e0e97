-- Goals and assists per 90 minutes over all current match statistics, 900 minutes or more.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed) WHERE rn = 1),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed) WHERE rn = 1),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, bi, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p FROM blocks),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) AS rn
                 FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL) WHERE rn = 1),
t AS (
  SELECT p.player.id AS player_id, sum(coalesce(p.statistics[1].games.minutes, 0)) AS minutes,
         sum(coalesce(p.statistics[1].goals.total, 0)) AS goals, sum(coalesce(p.statistics[1].goals.assists, 0)) AS assists
  FROM firsts WHERE fixture_id IN (SELECT fixture.id FROM cur) GROUP BY ALL)
SELECT player_id, minutes::BIGINT AS minutes, (goals * 90 / minutes)::DOUBLE AS goals_per90,
       (assists * 90 / minutes)::DOUBLE AS assists_per90
FROM t WHERE minutes >= 900

-- Season totals per player and team from each fixture's current statistics.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed) WHERE rn = 1),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed) WHERE rn = 1),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, bi, b.team.id AS team_id, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p
          FROM blocks),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) AS rn
                 FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL) WHERE rn = 1)
SELECT p.player.id AS player_id, team_id, c.league.season AS season,
       count(*) FILTER (WHERE p.statistics[1].games.minutes > 0) AS appearances,
       sum(coalesce(p.statistics[1].games.minutes, 0))::BIGINT AS minutes,
       sum(coalesce(p.statistics[1].goals.total, 0))::BIGINT AS goals,
       sum(coalesce(p.statistics[1].goals.assists, 0))::BIGINT AS assists,
       sum(coalesce(p.statistics[1].cards.yellow, 0))::BIGINT AS yellow,
       sum(coalesce(p.statistics[1].cards.red, 0))::BIGINT AS red,
       avg(TRY_CAST(p.statistics[1].games.rating AS DOUBLE)) AS avg_rating
FROM firsts JOIN cur c ON c.fixture.id = firsts.fixture_id
GROUP BY ALL

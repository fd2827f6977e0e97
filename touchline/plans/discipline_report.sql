-- Cards per team and season with player statistics, and the fixtures where the team has a current statistics block.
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
                 FROM lines WHERE len(p.statistics) > 0 AND p.player.id IS NOT NULL) WHERE rn = 1),
cards AS (
  SELECT team_id, c.league.season AS season, sum(coalesce(p.statistics[1].cards.yellow, 0)) AS yellow,
         sum(coalesce(p.statistics[1].cards.red, 0)) AS red
  FROM firsts JOIN cur c ON c.fixture.id = firsts.fixture_id GROUP BY ALL),
matches AS (
  SELECT b.b.team.id AS team_id, c.league.season AS season, count(DISTINCT b.fixture_id) AS matches
  FROM blocks b JOIN cur c ON c.fixture.id = b.fixture_id GROUP BY ALL)
SELECT m.team_id, m.season, m.matches, k.yellow::BIGINT AS yellow, k.red::BIGINT AS red,
       ((k.yellow + k.red) / m.matches)::DOUBLE AS cards_per_match
FROM cards k JOIN matches m ON k.team_id = m.team_id AND k.season = m.season

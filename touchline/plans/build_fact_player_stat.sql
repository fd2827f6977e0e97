-- Team 77's outfield lines from each focus fixture's current statistics response.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed WHERE fixture_id IN (SELECT fixture.id FROM cur)) WHERE rn = 1),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, bi, b.team.id AS team_id, generate_subscripts(b.players, 1) AS pi,
                 unnest(b.players) AS p FROM blocks WHERE b.team.id = 77),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) AS rn
                 FROM lines WHERE len(p.statistics) > 0 AND upper(coalesce(p.statistics[1].games.position, '')) <> 'G'
                   AND p.player.id IS NOT NULL) WHERE rn = 1)
SELECT fixture_id AS match_id, p.player.id AS player_id, team_id,
       p.statistics[1].games.minutes AS minutes_played,
       coalesce(p.statistics[1].goals.total, 0) AS goals, coalesce(p.statistics[1].goals.assists, 0) AS assists,
       coalesce(p.statistics[1].shots.total, 0) AS shots_total, coalesce(p.statistics[1].shots.on, 0) AS shots_on_target,
       coalesce(p.statistics[1].passes.total, 0) AS passes_total,
       TRY_CAST(p.statistics[1].passes.accuracy AS DECIMAL(5,2)) AS passes_accuracy,
       coalesce(p.statistics[1].tackles.total, 0) AS tackles,
       coalesce(p.statistics[1].cards.yellow, 0) AS yellow_cards, coalesce(p.statistics[1].cards.red, 0) AS red_cards,
       TRY_CAST(p.statistics[1].games.rating AS DECIMAL(3,1)) AS rating
FROM firsts

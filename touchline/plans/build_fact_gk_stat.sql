-- Team 77's goalkeeper lines with the clean-sheet flag.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed WHERE fixture_id IN (SELECT fixture.id FROM cur)) WHERE rn = 1),
blocks AS (SELECT fixture_id, generate_subscripts(stats, 1) AS bi, unnest(stats) AS b FROM resp),
lines AS (SELECT fixture_id, bi, generate_subscripts(b.players, 1) AS pi, unnest(b.players) AS p
          FROM blocks WHERE b.team.id = 77),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id, p.player.id ORDER BY bi, pi) AS rn
                 FROM lines WHERE len(p.statistics) > 0 AND upper(p.statistics[1].games.position) = 'G'
                   AND p.player.id IS NOT NULL) WHERE rn = 1)
SELECT fixture_id AS match_id, p.player.id AS player_id, p.statistics[1].games.minutes AS minutes_played,
       p.statistics[1].goals.saves AS saves, p.statistics[1].goals.conceded AS goals_conceded,
       coalesce(p.statistics[1].goals.conceded, 0) = 0 AND coalesce(p.statistics[1].games.minutes, 0) > 0 AS clean_sheet
FROM firsts

-- Current statistics responses of team 77's ten latest FT matches in league 100, season 2024.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77) AND league.id = 100 AND league.season = 2024
    AND fixture.status.short = 'FT'),
chosen AS (SELECT fixture.id AS fid FROM cur ORDER BY fixture.date DESC, request_seq, "position" LIMIT 10),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed WHERE fixture_id IN (SELECT fid FROM chosen)) WHERE rn = 1)
SELECT fixture_id, request_seq, fetched_at, len(stats)::INTEGER AS n_teams,
       coalesce(list_sum(list_transform(stats, lambda b: coalesce(len(b.players), 0))), 0)::INTEGER AS n_players
FROM resp

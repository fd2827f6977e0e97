-- Finished fixtures whose statistics are missing, incomplete or older than the final score.
WITH cur AS (
  SELECT fixture.id AS fixture_id, league.id AS league_id, league.season AS season, fixture.date AS kickoff_text,
         teams.home.id AS home, teams.away.id AS away, goals.home AS gh, goals.away AS ga
  FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn
        FROM fixture_feed WHERE fixture.id IS NOT NULL)
  WHERE rn = 1 AND fixture.status.short = 'FT'),
resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, request_seq DESC) AS rn
                 FROM player_stat_feed) WHERE rn = 1),
judged AS (
  SELECT cur.*, r.fixture_id IS NULL AS missing, r.fetched_at AS stats_fetched_at,
         list_transform(list_filter(r.stats, lambda b: len(b.players) > 0), lambda b: b.team.id) AS listed,
         (SELECT min(f.fetched_at) FROM fixture_feed f
          WHERE f.fixture.id = cur.fixture_id AND f.fixture.status.short = 'FT'
            AND f.goals.home IS NOT DISTINCT FROM cur.gh AND f.goals.away IS NOT DISTINCT FROM cur.ga) AS final_since
  FROM cur LEFT JOIN resp r ON r.fixture_id = cur.fixture_id),
reasons AS (
  SELECT *, CASE WHEN missing THEN 'missing'
                 WHEN NOT coalesce(list_contains(listed, home) AND list_contains(listed, away), false) THEN 'incomplete'
                 WHEN stats_fetched_at < final_since THEN 'outdated' END AS reason
  FROM judged)
SELECT fixture_id, league_id, season, kickoff_text, reason, stats_fetched_at FROM reasons WHERE reason IS NOT NULL

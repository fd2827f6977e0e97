-- Team 77's current fixtures in league 100, season 2024, numbered in feed order.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77) AND league.id = 100 AND league.season = 2024)
SELECT fixture.id AS fixture_id, fixture.date AS kickoff_text, fixture.status.short AS status, league.round AS round,
       teams.home.id AS home_team_id, teams.away.id AS away_team_id, goals.home AS home_goals, goals.away AS away_goals,
       row_number() OVER (ORDER BY request_seq, "position")::INTEGER AS ordinal
FROM cur

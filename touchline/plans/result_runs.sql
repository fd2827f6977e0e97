-- Longest runs of results per team, over all its matches in order of kick-off.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1),
sides AS (
  SELECT fixture.timestamp AS kickoff, fixture.id AS fixture_id, 0 AS away, teams.home.id AS team_id, sign(goals.home - goals.away) AS won FROM cur
  UNION ALL
  SELECT fixture.timestamp, fixture.id, 1, teams.away.id, sign(goals.away - goals.home) FROM cur),
series AS (
  SELECT s.*, k.run, CASE k.run WHEN 'winning' THEN won > 0 WHEN 'unbeaten' THEN won >= 0 ELSE won <= 0 END AS goes_on
  FROM sides s, (VALUES ('winning'), ('unbeaten'), ('winless')) k(run)
  WHERE team_id IS NOT NULL AND won IS NOT NULL AND kickoff IS NOT NULL),
islands AS (
  SELECT *, row_number() OVER w AS n, count(*) FILTER (WHERE NOT goes_on) OVER w AS island
  FROM series WINDOW w AS (PARTITION BY team_id, run ORDER BY kickoff, fixture_id, away)),
runs AS (
  SELECT team_id, run, count(*) AS matches, arg_min(fixture_id, n) AS first_fixture_id, arg_max(fixture_id, n) AS last_fixture_id, max(n) AS n
  FROM islands WHERE goes_on GROUP BY team_id, run, island)
SELECT team_id, run, matches, first_fixture_id, last_fixture_id
FROM (SELECT *, row_number() OVER (PARTITION BY team_id, run ORDER BY matches DESC, n DESC) AS rn FROM runs) WHERE rn = 1

-- Match fact after the weekly batches: the last batch's values, the first batch's load time.
WITH f AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM fixture_feed),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM f)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fixture.id ORDER BY wk DESC) AS last_k,
         min(wk) OVER (PARTITION BY fixture.id) AS first_wk,
         TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS full_date,
         CASE WHEN teams.home.id = 77 THEN goals.home ELSE goals.away END AS gf,
         CASE WHEN teams.home.id = 77 THEN goals.away ELSE goals.home END AS ga
  FROM cur)
SELECT fixture.id AS match_id,
       (year(full_date) * 10000 + month(full_date) * 100 + day(full_date))::INTEGER AS date_id,
       fixture.venue.id AS venue_id, teams.home.id AS home_team_id, teams.away.id AS away_team_id,
       league.name AS competition, goals.home AS home_goals, goals.away AS away_goals,
       CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' WHEN gf = ga THEN 'D' END AS result,
       NULL::DECIMAL(5,2) AS possession_pct, first_wk + INTERVAL 6 HOUR AS created_at
FROM ranked WHERE last_k = 1

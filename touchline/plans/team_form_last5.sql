-- Latest five results of every team as a string, newest first.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed) WHERE rn = 1),
sides AS (
  SELECT fixture.id AS fid, fixture.timestamp AS ts, teams.home.id AS team_id, goals.home AS gf, goals.away AS ga FROM cur
  UNION ALL
  SELECT fixture.id, fixture.timestamp, teams.away.id, goals.away, goals.home FROM cur),
played AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'D' END AS res,
         row_number() OVER (PARTITION BY team_id ORDER BY ts DESC, fid DESC) AS k
  FROM sides WHERE gf IS NOT NULL AND ga IS NOT NULL)
SELECT team_id, string_agg(res, '' ORDER BY k) AS form, arg_min(fid, k) AS last_fixture_id
FROM played WHERE k <= 5 GROUP BY ALL

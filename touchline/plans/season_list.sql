-- Seasons of the dates of team 77's current fixtures whose both teams are known, newest first.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
dates AS (
  SELECT DISTINCT ON (d) TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS d, league.season::VARCHAR AS season
  FROM cur ORDER BY d, request_seq, "position")
SELECT DISTINCT season FROM dates WHERE season IS NOT NULL AND d IS NOT NULL ORDER BY season DESC

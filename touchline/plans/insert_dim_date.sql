-- Date dimension after loading the weekly batches in order; a stored date keeps its first values.
WITH f AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS wk FROM fixture_feed),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM f)
  WHERE rn = 1 AND (teams.home.id = 77 OR teams.away.id = 77)),
dated AS (SELECT *, TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS full_date FROM cur),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wk, full_date ORDER BY request_seq, "position") AS r2
                 FROM dated) WHERE r2 = 1),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_date ORDER BY wk) AS r3 FROM batch) WHERE r3 = 1)
SELECT (year(full_date) * 10000 + month(full_date) * 100 + day(full_date))::INTEGER AS date_id, full_date,
       league.season::VARCHAR AS season, TRY_CAST(trim(string_split(league.round, '-')[-1]) AS INTEGER) AS matchweek,
       dayname(full_date) AS day_of_week, month(full_date)::INTEGER AS month, year(full_date)::INTEGER AS year
FROM kept

-- Current fixtures whose local date differs from the UTC date of kick-off.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fixture.id
                 ORDER BY fetched_at DESC, request_seq DESC, "position") AS rn FROM fixture_feed)
  WHERE rn = 1)
SELECT fixture.id AS fixture_id, fixture.date AS kickoff_text,
       TRY_CAST(substr(fixture.date, 1, 10) AS DATE) AS local_date,
       CAST(to_timestamp(fixture.timestamp) AT TIME ZONE 'UTC' AS DATE) AS utc_date
FROM cur
WHERE TRY_CAST(substr(fixture.date, 1, 10) AS DATE)
      <> CAST(to_timestamp(fixture.timestamp) AT TIME ZONE 'UTC' AS DATE)

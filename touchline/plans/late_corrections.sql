-- Fixtures changed after their first finished row, with that row and the last differing one.
WITH r AS (SELECT fixture.id AS fid, fetched_at, request_seq, "position" AS pos, fixture.status.short AS st,
                  goals.home AS h, goals.away AS a FROM fixture_feed),
first_final AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fid ORDER BY fetched_at, request_seq, pos) AS k
                 FROM r WHERE st IN ('FT', 'AET', 'PEN')) WHERE k = 1),
later AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.fid ORDER BY r.fetched_at DESC, r.request_seq DESC, r.pos DESC) AS k
  FROM r JOIN first_final f ON f.fid = r.fid
  WHERE (r.fetched_at, r.request_seq, r.pos) > (f.fetched_at, f.request_seq, f.pos)
    AND (r.st IS DISTINCT FROM f.st OR r.h IS DISTINCT FROM f.h OR r.a IS DISTINCT FROM f.a))
SELECT f.fid AS fixture_id, f.fetched_at AS first_final_at, l.fetched_at AS corrected_at,
       f.st AS old_status, l.st AS new_status, f.h AS old_home, f.a AS old_away, l.h AS new_home, l.a AS new_away
FROM first_final f JOIN later l ON l.fid = f.fid AND l.k = 1

, r AS (SELECT DISTINCT goat_code, snapshot_date, name, health_status, available FROM goat),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT snapshot_date FROM r)),
cur AS (SELECT r.*, d.prev FROM r JOIN d USING (snapshot_date) WHERE d.prev IS NOT NULL),
old AS (SELECT r.goat_code, d.snapshot_date AS snap, r.name, r.health_status, r.available
        FROM r JOIN d ON r.snapshot_date = d.prev)
SELECT d.snapshot_date,
       CAST((SELECT count(*) FROM cur c WHERE c.snapshot_date = d.snapshot_date
             AND NOT EXISTS (SELECT 1 FROM old o WHERE o.snap = c.snapshot_date AND o.goat_code = c.goat_code)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM old o WHERE o.snap = d.snapshot_date
             AND NOT EXISTS (SELECT 1 FROM cur c WHERE o.snap = c.snapshot_date AND o.goat_code = c.goat_code)) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM cur c JOIN old o ON o.snap = c.snapshot_date AND o.goat_code = c.goat_code
             WHERE c.snapshot_date = d.snapshot_date
               AND (c.health_status IS DISTINCT FROM o.health_status OR c.available IS DISTINCT FROM o.available)) AS BIGINT) AS changed,
       CAST((SELECT count(*) FROM cur c JOIN old o ON o.snap = c.snapshot_date AND o.goat_code = c.goat_code
             WHERE c.snapshot_date = d.snapshot_date AND c.name IS DISTINCT FROM o.name) AS BIGINT) AS renamed
FROM d WHERE d.prev IS NOT NULL

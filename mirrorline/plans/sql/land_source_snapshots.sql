SELECT 'src_user' AS table_name, (SELECT count(*) FROM src_user) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM src_user WHERE UserId IS NOT NULL)) AS rows_landed,
    (SELECT count(*) FROM src_user) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_user WHERE UserId IS NOT NULL)) AS rows_set_aside
UNION ALL
SELECT 'src_controller', (SELECT count(*) FROM src_controller),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM src_controller WHERE UnitId IS NOT NULL)),
    (SELECT count(*) FROM src_controller) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_controller WHERE UnitId IS NOT NULL))
UNION ALL
SELECT 'src_assignment', (SELECT count(*) FROM src_assignment),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM src_assignment WHERE SeqKey IS NOT NULL)),
    (SELECT count(*) FROM src_assignment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_assignment WHERE SeqKey IS NOT NULL))

WITH d AS (SELECT DISTINCT * FROM src_assignment WHERE UserId IS NOT NULL AND UnitId IS NOT NULL)
SELECT UserId, UnitId, max(SeqKey) AS SeqKey, arg_max_null(AccessLevel, SeqKey) AS AccessLevel, count(DISTINCT SeqKey) AS rows
FROM d GROUP BY UserId, UnitId

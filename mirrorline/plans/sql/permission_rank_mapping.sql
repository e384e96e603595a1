SELECT DISTINCT SeqKey, AccessLevel, CAST(CASE WHEN AccessLevel = 0 THEN 0 ELSE 50 END AS SMALLINT) AS Permission FROM src_assignment

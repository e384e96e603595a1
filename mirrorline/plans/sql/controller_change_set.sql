SELECT coalesce(s.UnitId, t.UnitId) AS UnitId,
    CASE WHEN s.UnitId IS NOT NULL AND t.UnitId IS NOT NULL THEN 'update' WHEN s.UnitId IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM src_controller s FULL OUTER JOIN tgt_controller t ON t.UnitId = s.UnitId

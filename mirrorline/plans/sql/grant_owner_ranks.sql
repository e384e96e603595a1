SELECT c.UnitId, c.OwnerId AS UserId, CASE WHEN count(a.Id) > 0 THEN 'raise' ELSE 'add' END AS action,
    max(a.Permission) AS previous_permission
FROM tgt_controller c LEFT JOIN tgt_assignment a ON a.UnitId = c.UnitId AND a.UserId = c.OwnerId
WHERE c.OwnerId IN (SELECT UserId FROM tgt_user)
GROUP BY c.UnitId, c.OwnerId
HAVING coalesce(max(a.Permission), 0) < 100

SELECT DISTINCT 'tgt_user' AS table_name, UserId AS key_value FROM src_user
WHERE Email IS NOT NULL AND UserId IN (SELECT UserId FROM tgt_user)
UNION ALL
SELECT DISTINCT 'tgt_controller', UnitId FROM src_controller WHERE UnitId IN (SELECT UnitId FROM tgt_controller)
UNION ALL
SELECT DISTINCT 'tgt_assignment', SeqKey FROM src_assignment WHERE SeqKey IN (SELECT Id FROM tgt_assignment)

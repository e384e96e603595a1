WITH da AS (SELECT DISTINCT * FROM src_assignment),
aorph AS (
    SELECT SeqKey, 'UserId' AS reference, UserId AS value FROM da
    WHERE UserId IS NULL OR UserId NOT IN (SELECT UserId FROM tgt_user)
    UNION ALL
    SELECT SeqKey, 'UnitId', UnitId FROM da
    WHERE UnitId IS NULL OR UnitId NOT IN (SELECT UnitId FROM tgt_controller)
)
SELECT * FROM aorph

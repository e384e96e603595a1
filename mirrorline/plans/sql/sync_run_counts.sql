WITH cand AS (
    SELECT *, trim(lower(Email), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) AS email_key
    FROM src_user
    WHERE Email IS NOT NULL AND trim(lower(Email), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) <> ''
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY email_key
            ORDER BY coalesce(Activated, false) DESC, (UserTypeId IS NOT DISTINCT FROM 24) DESC, UserId DESC) AS rn,
        count(*) OVER (PARTITION BY email_key) AS candidates
    FROM cand
),
winners AS (SELECT * FROM ranked WHERE rn = 1),
da AS (SELECT DISTINCT * FROM src_assignment),
pairs AS (
    SELECT *, row_number() OVER (PARTITION BY UserId, UnitId ORDER BY SeqKey DESC) AS prn
    FROM da
    WHERE UserId IN (SELECT UserId FROM winners) AND UnitId IN (SELECT UnitId FROM src_controller)
),
kept AS (SELECT * FROM pairs WHERE prn = 1),
cm AS (
    SELECT c.*, u.CompanyId AS manager_company_id, u.Email AS manager_email
    FROM src_controller c
    LEFT JOIN src_user u ON u.UserId = c.AccManagerId AND c.AccManagerId <> 0
),
orphan_free AS (
    SELECT * FROM da
    WHERE UserId IN (SELECT UserId FROM winners) AND UnitId IN (SELECT UnitId FROM src_controller)
)
SELECT 'users_read' AS metric, (SELECT count(*) FROM src_user) AS value
UNION ALL SELECT 'users_candidates', (SELECT count(*) FROM cand)
UNION ALL SELECT 'users_winners', (SELECT count(*) FROM winners)
UNION ALL SELECT 'users_inserted', (SELECT count(*) FROM winners WHERE UserId NOT IN (SELECT UserId FROM tgt_user))
UNION ALL SELECT 'users_updated', (SELECT count(*) FROM winners WHERE UserId IN (SELECT UserId FROM tgt_user))
UNION ALL SELECT 'users_deleted', (SELECT count(*) FROM tgt_user WHERE UserId NOT IN (SELECT UserId FROM winners))
UNION ALL SELECT 'controllers_read', (SELECT count(*) FROM src_controller)
UNION ALL SELECT 'owners_nulled', (SELECT count(*) FROM cm WHERE coalesce(AccManagerId <> 0, false)
    AND AccManagerId NOT IN (SELECT UserId FROM winners))
UNION ALL SELECT 'companies_nulled', (SELECT count(*) FROM cm WHERE coalesce(manager_company_id <> 0, false)
    AND manager_company_id NOT IN (SELECT CompanyId FROM tgt_company))
UNION ALL SELECT 'controllers_inserted', (SELECT count(*) FROM src_controller WHERE UnitId NOT IN (SELECT UnitId FROM tgt_controller))
UNION ALL SELECT 'controllers_updated', (SELECT count(*) FROM src_controller WHERE UnitId IN (SELECT UnitId FROM tgt_controller))
UNION ALL SELECT 'controllers_deleted', (SELECT count(*) FROM tgt_controller WHERE UnitId NOT IN (SELECT UnitId FROM src_controller))
UNION ALL SELECT 'assignments_read', (SELECT count(*) FROM da)
UNION ALL SELECT 'assignments_orphaned', (SELECT count(*) FROM da) - (SELECT count(*) FROM orphan_free)
UNION ALL SELECT 'assignments_kept', (SELECT count(*) FROM kept)
UNION ALL SELECT 'assignments_inserted', (SELECT count(*) FROM kept WHERE SeqKey NOT IN (SELECT Id FROM tgt_assignment))
UNION ALL SELECT 'assignments_updated', (SELECT count(*) FROM kept WHERE SeqKey IN (SELECT Id FROM tgt_assignment))
UNION ALL SELECT 'assignments_deleted', (SELECT count(*) FROM tgt_assignment WHERE Id NOT IN (SELECT SeqKey FROM kept))
UNION ALL SELECT 'assignments_duplicate', (SELECT count(*) FROM orphan_free) - (SELECT count(*) FROM kept)

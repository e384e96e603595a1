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
cm AS (
    SELECT c.*, u.CompanyId AS manager_company_id, u.Email AS manager_email
    FROM src_controller c
    LEFT JOIN src_user u ON u.UserId = c.AccManagerId AND c.AccManagerId <> 0
),
r AS (
    SELECT UnitId, AccManagerId, manager_company_id,
        CASE WHEN AccManagerId <> 0 AND AccManagerId IN (SELECT UserId FROM winners) THEN AccManagerId END AS OwnerId,
        CASE WHEN manager_company_id <> 0 AND manager_company_id IN (SELECT CompanyId FROM tgt_company) THEN manager_company_id END AS CompanyId
    FROM cm
)
SELECT UnitId, OwnerId, CompanyId,
    coalesce(AccManagerId <> 0, false) AND OwnerId IS NULL AS owner_nulled,
    coalesce(manager_company_id <> 0, false) AND CompanyId IS NULL AS company_nulled
FROM r

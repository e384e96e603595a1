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
removed AS (SELECT UserId FROM tgt_user WHERE UserId NOT IN (SELECT UserId FROM winners))
SELECT 'tgt_assignment' AS child_table, CAST(Id AS VARCHAR) AS child_id, UserId FROM tgt_assignment WHERE UserId IN (SELECT UserId FROM removed)
UNION ALL SELECT 'tgt_identity', Id, UserId FROM tgt_identity WHERE UserId IN (SELECT UserId FROM removed)
UNION ALL SELECT 'tgt_mfa_factor', Id, UserId FROM tgt_mfa_factor WHERE UserId IN (SELECT UserId FROM removed)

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
kept AS (SELECT * FROM pairs WHERE prn = 1)
SELECT coalesce(k.SeqKey, t.Id) AS Id,
    CASE WHEN k.SeqKey IS NOT NULL AND t.Id IS NOT NULL THEN 'update' WHEN k.SeqKey IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM kept k FULL OUTER JOIN tgt_assignment t ON t.Id = k.SeqKey

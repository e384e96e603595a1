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
removed AS (SELECT UserId FROM tgt_user WHERE UserId NOT IN (SELECT UserId FROM winners)),
removed_units AS (SELECT UnitId FROM tgt_controller WHERE UnitId NOT IN (SELECT UnitId FROM src_controller)),
alive AS (
    SELECT * FROM tgt_assignment
    WHERE UserId NOT IN (SELECT UserId FROM removed) AND UnitId NOT IN (SELECT UnitId FROM removed_units)
),
na AS (
    SELECT k.SeqKey AS Id, k.UserId, k.UnitId,
        CAST(CASE WHEN k.AccessLevel = 0 THEN 0 ELSE 50 END AS SMALLINT) AS Permission,
        coalesce(k.SendSMSAlarm = 1, false) AS SendSmsAlarm,
        coalesce(k.SendEmailAlarm IN ('1', 'true'), false) AS SendEmailAlarm,
        CASE WHEN a.Id IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE a.CreatedAt END AS CreatedAt, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS UpdatedAt
    FROM kept k LEFT JOIN alive a ON a.Id = k.SeqKey
)
SELECT * FROM na

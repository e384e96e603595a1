WITH reached AS (
    SELECT a.UnitId,
        CASE WHEN a.SendSmsAlarm AND trim(u.Mobile, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) <> '' AND u.Mobile <> '0000000000' THEN u.Mobile END AS sms,
        CASE WHEN a.SendEmailAlarm AND trim(u.Email, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) <> '' THEN u.Email END AS email
    FROM tgt_assignment a JOIN tgt_user u ON u.UserId = a.UserId
    WHERE u.Activated
)
SELECT c.UnitId, c.SystemId,
    coalesce((SELECT list(DISTINCT sms ORDER BY sms) FROM reached r WHERE r.UnitId = c.UnitId AND sms IS NOT NULL), []) AS sms_numbers,
    coalesce((SELECT list(DISTINCT email ORDER BY email) FROM reached r WHERE r.UnitId = c.UnitId AND email IS NOT NULL), []) AS emails
FROM tgt_controller c
WHERE c.Activated

WITH cand AS (
    SELECT *, trim(lower(Email), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) AS email_key
    FROM src_user
    WHERE Email IS NOT NULL AND trim(lower(Email), (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) <> ''
),
n AS (
    SELECT 'src_user' AS table_name, (SELECT count(*) FROM cand) AS rows
    UNION ALL SELECT 'src_controller', (SELECT count(*) FROM src_controller)
    UNION ALL SELECT 'src_assignment', (SELECT count(*) FROM src_assignment)
)
SELECT table_name, rows, CASE WHEN rows = 0 THEN 'skip' ELSE 'load' END AS migrate_action,
    CASE WHEN rows > 0 THEN 'sync' ELSE 'refuse' END AS sync_action
FROM n

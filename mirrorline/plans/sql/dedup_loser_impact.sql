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
a AS (SELECT UserId, count(*) AS n FROM da GROUP BY UserId),
c AS (SELECT AccManagerId AS UserId, count(*) AS n FROM src_controller GROUP BY AccManagerId)
SELECT l.UserId, w.UserId AS winner_user_id, coalesce(a.n, 0) AS assignments_lost, coalesce(c.n, 0) AS controllers_unowned
FROM cand l JOIN winners w ON w.email_key = l.email_key AND w.UserId <> l.UserId
LEFT JOIN a ON a.UserId = l.UserId LEFT JOIN c ON c.UserId = l.UserId

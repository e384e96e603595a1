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
su AS (
    SELECT UserId, CompanyId, Email, false AS EmailVerified,
        CASE WHEN Mobile IS NULL OR trim(Mobile, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279))) = '' THEN '0000000000' ELSE Mobile END AS Mobile,
        false AS MobileVerified, coalesce(nullif(UserName, ''), nullif(Name, ''), Email) AS Name, PasswordHash, CAST(NULL AS VARCHAR) AS Avatar,
        CASE WHEN UserTypeId = 22 THEN ['super'] WHEN Production = 1 THEN ['manager', 'owner']
             WHEN UserTypeId = 24 THEN ['manager'] ELSE ['operator'] END AS Roles,
        CASE WHEN UserTypeId = 22 THEN CAST([] AS BIGINT[]) WHEN Production = 1 OR UserTypeId = 24 THEN [CompanyId]
             ELSE CAST([] AS BIGINT[]) END AS ManagedCompanyIds,
        coalesce(Activated, false) AS Activated, false AS MfaEnabled, CAST([] AS VARCHAR[]) AS LinkedProviders,
        timezone('UTC', LastLoginTime) AS LastLoginTime,
        coalesce(timezone('UTC', DateCreated), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS CreatedAt,
        coalesce(timezone('UTC', LastUpdateDate), timezone('UTC', DateCreated), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS UpdatedAt
    FROM winners
)
SELECT s.UserId,
    s.CompanyId,
    s.Email,
    CASE WHEN t.UserId IS NULL THEN s.EmailVerified ELSE t.EmailVerified END AS EmailVerified,
    s.Mobile,
    CASE WHEN t.UserId IS NULL THEN s.MobileVerified ELSE t.MobileVerified END AS MobileVerified,
    s.Name,
    s.PasswordHash,
    CASE WHEN t.UserId IS NULL THEN s.Avatar ELSE t.Avatar END AS Avatar,
    s.Roles,
    s.ManagedCompanyIds,
    s.Activated,
    CASE WHEN t.UserId IS NULL THEN s.MfaEnabled ELSE t.MfaEnabled END AS MfaEnabled,
    CASE WHEN t.UserId IS NULL THEN s.LinkedProviders ELSE t.LinkedProviders END AS LinkedProviders,
    s.LastLoginTime,
    CASE WHEN t.UserId IS NULL THEN s.CreatedAt ELSE t.CreatedAt END AS CreatedAt,
    CASE WHEN t.UserId IS NULL THEN s.UpdatedAt ELSE CASE WHEN s.CompanyId IS DISTINCT FROM t.CompanyId OR s.Email IS DISTINCT FROM t.Email OR s.Mobile IS DISTINCT FROM t.Mobile OR s.Name IS DISTINCT FROM t.Name OR s.PasswordHash IS DISTINCT FROM t.PasswordHash OR s.Roles IS DISTINCT FROM t.Roles OR s.ManagedCompanyIds IS DISTINCT FROM t.ManagedCompanyIds OR s.Activated IS DISTINCT FROM t.Activated OR s.LastLoginTime IS DISTINCT FROM t.LastLoginTime THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE t.UpdatedAt END END AS UpdatedAt
FROM su s LEFT JOIN tgt_user t ON t.UserId = s.UserId

WITH mu AS (
    SELECT UserId, CompanyId, Email, coalesce(Activated, false) AS EmailVerified,
        CASE WHEN Mobile IS NULL OR Mobile = '' THEN '0000000000' ELSE Mobile END AS Mobile,
        coalesce(IsPhoneVerified, false) AS MobileVerified, coalesce(nullif(UserName, ''), nullif(Name, ''), Email) AS Name,
        coalesce(PasswordHash, '') AS PasswordHash, nullif(Logo, '') AS Avatar,
        CASE WHEN UserTypeId = 22 THEN ['super'] WHEN Production = 1 THEN ['manager', 'owner']
             WHEN UserTypeId = 24 THEN ['manager'] ELSE ['operator'] END AS Roles,
        CASE WHEN UserTypeId = 22 THEN CAST([] AS BIGINT[]) WHEN Production = 1 OR UserTypeId = 24 THEN [CompanyId]
             ELSE CAST([] AS BIGINT[]) END AS ManagedCompanyIds,
        coalesce(Activated, false) AS Activated, coalesce(RequiresTwoFactorAuth, false) AS MfaEnabled,
        CAST([] AS VARCHAR[]) AS LinkedProviders, timezone('UTC', LastLoginTime) AS LastLoginTime,
        timezone('UTC', DateCreated) AS CreatedAt, timezone('UTC', LastUpdateDate) AS UpdatedAt
    FROM src_user WHERE Email IS NOT NULL
),
ma AS (
    SELECT SeqKey AS Id, UserId, UnitId, CAST(CASE WHEN AccessLevel = 0 THEN 0 ELSE 50 END AS SMALLINT) AS Permission,
        coalesce(SendSMSAlarm = 1, false) AS SendSmsAlarm, false AS SendEmailAlarm,
        TIMESTAMPTZ '2025-01-01 00:00:00+00' AS CreatedAt, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS UpdatedAt
    FROM (SELECT DISTINCT * FROM src_assignment)
)
SELECT 'tgt_user' AS table_name, 'UserId' AS key_name, CAST(UserId AS VARCHAR) AS value, count(*) AS rows
FROM mu WHERE UserId IS NOT NULL GROUP BY UserId HAVING count(*) > 1
UNION ALL
SELECT 'tgt_user', 'Email', Email, count(*) FROM mu WHERE Email IS NOT NULL GROUP BY Email HAVING count(*) > 1
UNION ALL
SELECT 'tgt_assignment', 'Id', CAST(Id AS VARCHAR), count(*) FROM ma WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT 'tgt_assignment', 'UserId,UnitId', CAST(UserId AS VARCHAR) || '|' || CAST(UnitId AS VARCHAR), count(*)
FROM ma WHERE UserId IS NOT NULL AND UnitId IS NOT NULL GROUP BY UserId, UnitId HAVING count(*) > 1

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
)
SELECT * FROM mu

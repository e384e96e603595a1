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
prod AS (SELECT * FROM src_user WHERE Production = 1 AND CompanyId IS NOT NULL),
cw AS (
    SELECT *, row_number() OVER (PARTITION BY CompanyId ORDER BY UserId) AS crn,
        count(*) OVER (PARTITION BY CompanyId) AS candidates
    FROM prod
),
derived AS (
    SELECT CompanyId, UserName AS CompanyName, UserId AS ManagerId, nullif(JWCode, '') AS JwCode, UserName AS "Desc",
        nullif(Mobile, '') AS Phone, nullif(Email, '') AS Email,
        coalesce(nullif(Logo, ''), 'YourLogoGoesToHere.JPG') AS CompanyLogo, true AS Activated,
        timezone('UTC', DateCreated) AS CreatedAt, timezone('UTC', LastUpdateDate) AS UpdatedAt
    FROM cw WHERE crn = 1
),
manual_keyed AS (
    SELECT * EXCLUDE (mrn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CompanyId ORDER BY CompanyName, CreatedAt, Email) AS mrn
        FROM manual_company WHERE CompanyId IS NOT NULL) WHERE mrn = 1
),
with_keyed AS (
    SELECT CompanyId, CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, Activated, CreatedAt, UpdatedAt FROM derived
    UNION ALL
    SELECT CompanyId, CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, true, CreatedAt, UpdatedAt
    FROM manual_keyed WHERE CompanyId NOT IN (SELECT CompanyId FROM derived)
),
numbered AS (
    SELECT (SELECT coalesce(max(CompanyId), 0) FROM with_keyed)
            + row_number() OVER (ORDER BY CompanyName NULLS LAST, CreatedAt NULLS LAST, Email NULLS LAST,
                                 JwCode NULLS LAST, Phone NULLS LAST) AS CompanyId,
        CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, true AS Activated, CreatedAt, UpdatedAt
    FROM manual_company WHERE CompanyId IS NULL
),
companies AS (SELECT * FROM with_keyed UNION ALL SELECT * FROM numbered),
cm AS (
    SELECT c.*, u.CompanyId AS manager_company_id, u.Email AS manager_email
    FROM src_controller c
    LEFT JOIN src_user u ON u.UserId = c.AccManagerId AND c.AccManagerId <> 0
),
mc AS (
    SELECT UnitId AS UnitId,
        nullif(SerialNo, 0) AS SerialNo,
        SIMCardNo AS SimCardNo,
        nullif(AccManagerId, 0) AS OwnerId,
        nullif(manager_company_id, 0) AS CompanyId,
        SystemID AS SystemId,
        nullif(FirmwareVersion, '') AS FirmwareVersion,
        nullif(ControllerModel, '') AS ModelType,
        nullif(LinuxTimeZoneId, '') AS TimezoneId,
        ProductionStatus AS Status,
        coalesce(Activated, false) AS Activated,
        timezone('UTC', DateCreated) AS DateCreated,
        timezone('UTC', DateLastUpdate) AS DateLastUpdated,
        nullif(SiteLocation, '') AS Creator,
        list_filter(list_transform(string_split(coalesce(Suburb, ''), ','), lambda x: trim(x, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)))), lambda x: x <> '') AS Tags,
        nullif(manager_email, '') AS BillingEmail,
        nullif(Barcode, '') AS BarCode,
        nullif(CustPO, '') AS PoNumber,
        nullif(Serials, '') AS SpareParts,
        nullif(Notes, '') AS Notes
    FROM cm
),
ma AS (
    SELECT SeqKey AS Id, UserId, UnitId, CAST(CASE WHEN AccessLevel = 0 THEN 0 ELSE 50 END AS SMALLINT) AS Permission,
        coalesce(SendSMSAlarm = 1, false) AS SendSmsAlarm, false AS SendEmailAlarm,
        TIMESTAMPTZ '2025-01-01 00:00:00+00' AS CreatedAt, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS UpdatedAt
    FROM (SELECT DISTINCT * FROM src_assignment)
),
flags AS (
    SELECT
        (SELECT count(*) FROM src_user) = 0 OR (
            NOT EXISTS (SELECT 1 FROM mu WHERE CompanyId IS NULL OR Email IS NULL OR Name IS NULL OR PasswordHash IS NULL
                        OR length(rtrim(Email, ' ')) > 100 OR length(rtrim(Name, ' ')) > 100 OR length(rtrim(Mobile, ' ')) > 50)
            AND NOT EXISTS (SELECT 1 FROM mu GROUP BY UserId HAVING count(*) > 1)
            AND NOT EXISTS (SELECT 1 FROM mu WHERE Email IS NOT NULL GROUP BY Email HAVING count(*) > 1)) AS users_ok,
        (SELECT count(*) FROM src_user) = 0 OR (
            NOT EXISTS (SELECT 1 FROM companies WHERE CompanyName IS NULL OR length(rtrim(CompanyName, ' ')) > 200)
            AND NOT EXISTS (SELECT 1 FROM companies GROUP BY CompanyId HAVING count(*) > 1)
            AND NOT EXISTS (SELECT 1 FROM companies WHERE CompanyName IS NOT NULL GROUP BY CompanyName
                            HAVING count(*) > 1)) AS companies_ok,
        (SELECT count(*) FROM src_controller) = 0 OR (
            NOT EXISTS (SELECT 1 FROM mc WHERE SimCardNo IS NULL OR SystemId IS NULL OR length(rtrim(SimCardNo, ' ')) > 50 OR length(rtrim(SystemId, ' ')) > 100 OR length(rtrim(FirmwareVersion, ' ')) > 50 OR length(rtrim(ModelType, ' ')) > 50 OR length(rtrim(TimezoneId, ' ')) > 50 OR length(rtrim(Creator, ' ')) > 255 OR length(rtrim(BillingEmail, ' ')) > 100 OR length(rtrim(BarCode, ' ')) > 50 OR length(rtrim(PoNumber, ' ')) > 50 OR length(rtrim(SpareParts, ' ')) > 200)
            AND NOT EXISTS (SELECT 1 FROM mc GROUP BY UnitId HAVING count(*) > 1)
            AND NOT EXISTS (SELECT 1 FROM mc WHERE OwnerId IS NOT NULL AND OwnerId NOT IN (SELECT UserId FROM mu))
            AND NOT EXISTS (SELECT 1 FROM mc WHERE CompanyId IS NOT NULL
                            AND CompanyId NOT IN (SELECT CompanyId FROM companies))) AS controllers_ok,
        (SELECT count(*) FROM src_assignment) = 0 OR (
            NOT EXISTS (SELECT 1 FROM ma WHERE UserId IS NULL OR UnitId IS NULL
                        OR UserId NOT IN (SELECT UserId FROM mu) OR UnitId NOT IN (SELECT UnitId FROM mc))
            AND NOT EXISTS (SELECT 1 FROM ma GROUP BY Id HAVING count(*) > 1)
            AND NOT EXISTS (SELECT 1 FROM ma GROUP BY UserId, UnitId HAVING count(*) > 1)) AS assignments_ok
)
SELECT 'reset' AS step, 1 AS position, true AS ok, CAST(0 AS BIGINT) AS rows_written
UNION ALL
SELECT 'users', 2, users_ok, CASE WHEN users_ok THEN (SELECT count(*) FROM mu) ELSE 0 END FROM flags
UNION ALL
SELECT 'companies', 3, companies_ok, CASE WHEN companies_ok AND (SELECT count(*) FROM src_user) > 0
    THEN (SELECT count(*) FROM companies) ELSE 0 END FROM flags WHERE users_ok
UNION ALL
SELECT 'controllers', 4, controllers_ok, CASE WHEN controllers_ok THEN (SELECT count(*) FROM mc) ELSE 0 END
FROM flags WHERE users_ok AND companies_ok
UNION ALL
SELECT 'assignments', 5, assignments_ok, CASE WHEN assignments_ok THEN (SELECT count(*) FROM ma) ELSE 0 END
FROM flags WHERE users_ok AND companies_ok AND controllers_ok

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
)
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'CompanyId' AS "column" FROM mu WHERE CompanyId IS NULL
UNION ALL
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'Email' AS "column" FROM mu WHERE Email IS NULL
UNION ALL
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'Name' AS "column" FROM mu WHERE Name IS NULL
UNION ALL
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'PasswordHash' AS "column" FROM mu WHERE PasswordHash IS NULL
UNION ALL
SELECT 'tgt_controller', UnitId, 'SimCardNo' FROM mc WHERE SimCardNo IS NULL
UNION ALL
SELECT 'tgt_controller', UnitId, 'SystemId' FROM mc WHERE SystemId IS NULL
UNION ALL
SELECT 'tgt_assignment', Id, 'UserId' FROM ma WHERE UserId IS NULL
UNION ALL
SELECT 'tgt_assignment', Id, 'UnitId' FROM ma WHERE UnitId IS NULL

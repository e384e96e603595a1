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
)
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'Email' AS "column", CAST(length(rtrim(Email, ' ')) AS INTEGER) AS length FROM mu WHERE length(rtrim(Email, ' ')) > 100
UNION ALL
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'Mobile' AS "column", CAST(length(rtrim(Mobile, ' ')) AS INTEGER) AS length FROM mu WHERE length(rtrim(Mobile, ' ')) > 50
UNION ALL
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'Name' AS "column", CAST(length(rtrim(Name, ' ')) AS INTEGER) AS length FROM mu WHERE length(rtrim(Name, ' ')) > 100
UNION ALL
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'PasswordHash' AS "column", CAST(length(rtrim(PasswordHash, ' ')) AS INTEGER) AS length FROM mu WHERE length(rtrim(PasswordHash, ' ')) > 255
UNION ALL
SELECT 'tgt_user' AS table_name, UserId AS key_value, 'Avatar' AS "column", CAST(length(rtrim(Avatar, ' ')) AS INTEGER) AS length FROM mu WHERE length(rtrim(Avatar, ' ')) > 255
UNION ALL
SELECT 'tgt_controller', UnitId, 'SimCardNo', CAST(length(rtrim(SimCardNo, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(SimCardNo, ' ')) > 50
UNION ALL
SELECT 'tgt_controller', UnitId, 'SystemId', CAST(length(rtrim(SystemId, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(SystemId, ' ')) > 100
UNION ALL
SELECT 'tgt_controller', UnitId, 'FirmwareVersion', CAST(length(rtrim(FirmwareVersion, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(FirmwareVersion, ' ')) > 50
UNION ALL
SELECT 'tgt_controller', UnitId, 'ModelType', CAST(length(rtrim(ModelType, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(ModelType, ' ')) > 50
UNION ALL
SELECT 'tgt_controller', UnitId, 'TimezoneId', CAST(length(rtrim(TimezoneId, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(TimezoneId, ' ')) > 50
UNION ALL
SELECT 'tgt_controller', UnitId, 'Creator', CAST(length(rtrim(Creator, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(Creator, ' ')) > 255
UNION ALL
SELECT 'tgt_controller', UnitId, 'BillingEmail', CAST(length(rtrim(BillingEmail, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(BillingEmail, ' ')) > 100
UNION ALL
SELECT 'tgt_controller', UnitId, 'BarCode', CAST(length(rtrim(BarCode, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(BarCode, ' ')) > 50
UNION ALL
SELECT 'tgt_controller', UnitId, 'PoNumber', CAST(length(rtrim(PoNumber, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(PoNumber, ' ')) > 50
UNION ALL
SELECT 'tgt_controller', UnitId, 'SpareParts', CAST(length(rtrim(SpareParts, ' ')) AS INTEGER) FROM mc WHERE length(rtrim(SpareParts, ' ')) > 200

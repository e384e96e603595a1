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
),
nu AS (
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
    CASE WHEN t.UserId IS NULL THEN s.UpdatedAt ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS UpdatedAt
    FROM su s LEFT JOIN tgt_user t ON t.UserId = s.UserId
),
cm AS (
    SELECT c.*, u.CompanyId AS manager_company_id, u.Email AS manager_email
    FROM src_controller c
    LEFT JOIN src_user u ON u.UserId = c.AccManagerId AND c.AccManagerId <> 0
),
sc AS (
    SELECT UnitId AS UnitId,
        nullif(SerialNo, 0) AS SerialNo,
        SIMCardNo AS SimCardNo,
        CASE WHEN AccManagerId <> 0 AND AccManagerId IN (SELECT UserId FROM winners) THEN AccManagerId END AS OwnerId,
        CASE WHEN manager_company_id <> 0 AND manager_company_id IN (SELECT CompanyId FROM tgt_company) THEN manager_company_id END AS CompanyId,
        SystemID AS SystemId,
        nullif(FirmwareVersion, '') AS FirmwareVersion,
        nullif(ControllerModel, '') AS ModelType,
        nullif(LinuxTimeZoneId, '') AS TimezoneId,
        ProductionStatus AS Status,
        coalesce(Activated, false) AS Activated,
        coalesce(timezone('UTC', DateCreated), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DateCreated,
        coalesce(timezone('UTC', DateLastUpdate), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS DateLastUpdated,
        nullif(SiteLocation, '') AS Creator,
        list_filter(list_transform(string_split(coalesce(Suburb, ''), ','), lambda x: trim(x, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || chr(65279)))), lambda x: x <> '') AS Tags,
        nullif(manager_email, '') AS BillingEmail,
        nullif(Barcode, '') AS BarCode,
        nullif(CustPO, '') AS PoNumber,
        nullif(Serials, '') AS SpareParts,
        nullif(Notes, '') AS Notes
    FROM cm
),
removed AS (SELECT UserId FROM tgt_user WHERE UserId NOT IN (SELECT UserId FROM winners)),
bad AS (
    SELECT 1 FROM nu WHERE CompanyId IS NULL OR Email IS NULL OR Name IS NULL OR PasswordHash IS NULL OR Activated IS NULL OR MfaEnabled IS NULL OR LinkedProviders IS NULL OR length(rtrim(Email, ' ')) > 100 OR length(rtrim(Mobile, ' ')) > 50 OR length(rtrim(Name, ' ')) > 100 OR length(rtrim(PasswordHash, ' ')) > 255 OR length(rtrim(Avatar, ' ')) > 255
    UNION ALL SELECT 1 FROM (SELECT Email FROM nu GROUP BY Email HAVING count(*) > 1)
    UNION ALL SELECT 1 FROM sc WHERE SimCardNo IS NULL OR SystemId IS NULL OR Activated IS NULL OR length(rtrim(SimCardNo, ' ')) > 50 OR length(rtrim(SystemId, ' ')) > 100 OR length(rtrim(FirmwareVersion, ' ')) > 50 OR length(rtrim(ModelType, ' ')) > 50 OR length(rtrim(TimezoneId, ' ')) > 50 OR length(rtrim(Creator, ' ')) > 255 OR length(rtrim(BillingEmail, ' ')) > 100 OR length(rtrim(BarCode, ' ')) > 50 OR length(rtrim(PoNumber, ' ')) > 50 OR length(rtrim(SpareParts, ' ')) > 200
    UNION ALL SELECT 1 FROM (SELECT Provider, ProviderUserId FROM tgt_identity
                             WHERE UserId NOT IN (SELECT UserId FROM removed)
                             GROUP BY Provider, ProviderUserId HAVING count(*) > 1)
),
counts AS (
    SELECT 'tgt_user' AS table_name,
        (SELECT count(*) FROM winners WHERE UserId NOT IN (SELECT UserId FROM tgt_user)) AS inserted,
        (SELECT count(*) FROM winners WHERE UserId IN (SELECT UserId FROM tgt_user)) AS updated,
        (SELECT count(*) FROM removed) AS deleted,
        (SELECT count(*) FROM winners) AS rows_after
    UNION ALL
    SELECT 'tgt_company', 0, 0, 0, (SELECT count(*) FROM tgt_company)
    UNION ALL
    SELECT 'tgt_controller',
        (SELECT count(*) FROM src_controller WHERE UnitId NOT IN (SELECT UnitId FROM tgt_controller)),
        (SELECT count(*) FROM src_controller WHERE UnitId IN (SELECT UnitId FROM tgt_controller)),
        (SELECT count(*) FROM tgt_controller WHERE UnitId NOT IN (SELECT UnitId FROM src_controller)),
        (SELECT count(*) FROM src_controller)
    UNION ALL
    SELECT 'tgt_assignment',
        (SELECT count(*) FROM kept WHERE SeqKey NOT IN (SELECT Id FROM tgt_assignment)),
        (SELECT count(*) FROM kept WHERE SeqKey IN (SELECT Id FROM tgt_assignment)),
        (SELECT count(*) FROM tgt_assignment WHERE Id NOT IN (SELECT SeqKey FROM kept)),
        (SELECT count(*) FROM kept)
    UNION ALL
    SELECT 'tgt_identity', 0, 0,
        (SELECT count(*) FROM tgt_identity WHERE UserId IN (SELECT UserId FROM removed)),
        (SELECT count(*) FROM tgt_identity WHERE UserId NOT IN (SELECT UserId FROM removed))
    UNION ALL
    SELECT 'tgt_mfa_factor', 0, 0,
        (SELECT count(*) FROM tgt_mfa_factor WHERE UserId IN (SELECT UserId FROM removed)),
        (SELECT count(*) FROM tgt_mfa_factor WHERE UserId NOT IN (SELECT UserId FROM removed))
)
SELECT table_name, rows_after FROM counts WHERE NOT EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT * FROM (
    SELECT 'tgt_user' AS table_name, (SELECT count(*) FROM tgt_user) AS rows_after
    UNION ALL SELECT 'tgt_company', (SELECT count(*) FROM tgt_company)
    UNION ALL SELECT 'tgt_controller', (SELECT count(*) FROM tgt_controller)
    UNION ALL SELECT 'tgt_assignment', (SELECT count(*) FROM tgt_assignment)
    UNION ALL SELECT 'tgt_identity', (SELECT count(*) FROM tgt_identity)
    UNION ALL SELECT 'tgt_mfa_factor', (SELECT count(*) FROM tgt_mfa_factor)
) WHERE EXISTS (SELECT 1 FROM bad)

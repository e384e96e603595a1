WITH next_user AS (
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
        CASE WHEN t.UserId IS NULL THEN s.UpdatedAt ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS UpdatedAt
    FROM su s LEFT JOIN tgt_user t ON t.UserId = s.UserId
),
next_controller AS (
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
    )
    SELECT s.UnitId,
        s.SerialNo,
        s.SimCardNo,
        s.OwnerId,
        s.CompanyId,
        s.SystemId,
        s.FirmwareVersion,
        s.ModelType,
        s.TimezoneId,
        s.Status,
        s.Activated,
        CASE WHEN t.UnitId IS NULL THEN s.DateCreated ELSE t.DateCreated END AS DateCreated,
        CASE WHEN t.UnitId IS NULL THEN s.DateLastUpdated ELSE TIMESTAMPTZ '2025-01-01 00:00:00+00' END AS DateLastUpdated,
        s.Creator,
        s.Tags,
        s.BillingEmail,
        s.BarCode,
        s.PoNumber,
        s.SpareParts,
        s.Notes
    FROM sc s LEFT JOIN tgt_controller t ON t.UnitId = s.UnitId
),
next_assignment AS (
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
    removed AS (SELECT UserId FROM tgt_user WHERE UserId NOT IN (SELECT UserId FROM winners)),
    removed_units AS (SELECT UnitId FROM tgt_controller WHERE UnitId NOT IN (SELECT UnitId FROM src_controller)),
    alive AS (
        SELECT * FROM tgt_assignment
        WHERE UserId NOT IN (SELECT UserId FROM removed) AND UnitId NOT IN (SELECT UnitId FROM removed_units)
    ),
    na AS (
        SELECT k.SeqKey AS Id, k.UserId, k.UnitId,
            CAST(CASE WHEN k.AccessLevel = 0 THEN 0 ELSE 50 END AS SMALLINT) AS Permission,
            coalesce(k.SendSMSAlarm = 1, false) AS SendSmsAlarm,
            coalesce(k.SendEmailAlarm IN ('1', 'true'), false) AS SendEmailAlarm,
            CASE WHEN a.Id IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE a.CreatedAt END AS CreatedAt, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS UpdatedAt
        FROM kept k LEFT JOIN alive a ON a.Id = k.SeqKey
    )
    SELECT * FROM na
),
old AS (
    SELECT a.UserId, a.UnitId, max(a.Permission) AS Permission
    FROM tgt_assignment a JOIN tgt_user u ON u.UserId = a.UserId JOIN tgt_controller c ON c.UnitId = a.UnitId
    WHERE u.Activated AND c.Activated
    GROUP BY a.UserId, a.UnitId
),
new AS (
    SELECT a.UserId, a.UnitId, max(a.Permission) AS Permission
    FROM next_assignment a JOIN next_user u ON u.UserId = a.UserId JOIN next_controller c ON c.UnitId = a.UnitId
    WHERE u.Activated AND c.Activated
    GROUP BY a.UserId, a.UnitId
)
SELECT coalesce(old.UserId, new.UserId) AS UserId, coalesce(old.UnitId, new.UnitId) AS UnitId,
    CASE WHEN old.UserId IS NULL THEN 'gained' WHEN new.UserId IS NULL THEN 'lost' ELSE 'rank' END AS change,
    old.Permission AS previous_permission, new.Permission AS new_permission
FROM old FULL JOIN new ON new.UserId = old.UserId AND new.UnitId = old.UnitId
WHERE old.Permission IS DISTINCT FROM new.Permission

WITH cm AS (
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
corph AS (
    SELECT UnitId, 'OwnerId' AS reference, OwnerId AS value FROM mc
    WHERE OwnerId IS NOT NULL AND OwnerId NOT IN (SELECT UserId FROM tgt_user)
    UNION ALL
    SELECT UnitId, 'CompanyId', CompanyId FROM mc
    WHERE CompanyId IS NOT NULL AND CompanyId NOT IN (SELECT CompanyId FROM tgt_company)
)
SELECT * FROM corph

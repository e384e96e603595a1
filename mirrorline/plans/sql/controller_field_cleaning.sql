SELECT UnitId, nullif(SerialNo, 0) AS SerialNo, ProductionStatus AS Status,
    nullif(FirmwareVersion, '') AS FirmwareVersion,
    nullif(ControllerModel, '') AS ModelType,
    nullif(LinuxTimeZoneId, '') AS TimezoneId,
    nullif(SiteLocation, '') AS Creator,
    nullif(Barcode, '') AS BarCode,
    nullif(CustPO, '') AS PoNumber,
    nullif(Serials, '') AS SpareParts,
    nullif(Notes, '') AS Notes
FROM src_controller

"""Small hand-made tables for the tests.

Every name, email and id below is made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from mirrorline.sources.tables import DECLARED, table_path

T0 = datetime(2024, 6, 1, 12, 0)
NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)

USER_DEFAULTS = dict(UserId=None, CompanyId=1000, UserTypeId=23, Email=None, Mobile="5550000001",
                     IsPhoneVerified=False, UserName="name", Name="short", PasswordHash="hash", Logo=None,
                     Production=0, Activated=True, RequiresTwoFactorAuth=False, LastLoginTime=T0,
                     DateCreated=T0, LastUpdateDate=T0, JWCode="JW1")
CONTROLLER_DEFAULTS = dict(UnitId=None, SerialNo=7, SIMCardNo="SIM", AccManagerId=0, SystemID="SYS",
                           FirmwareVersion="v1", ControllerModel="M", LinuxTimeZoneId="UTC", ProductionStatus=3,
                           Activated=True, DateCreated=T0, DateLastUpdate=T0, SiteLocation="site", Suburb="a,b",
                           Barcode="B", CustPO="PO", Serials="", Notes=None)
ASSIGNMENT_DEFAULTS = dict(SeqKey=None, UserId=None, UnitId=None, AccessLevel=1, SendSMSAlarm=1,
                           SendEmailAlarm="1")


def rows(defaults: dict, items: list[dict]) -> list[tuple]:
    return [tuple({**defaults, **it}[k] for k in defaults) for it in items]


def frame(spark, name: str, data: list[tuple]):
    return spark.createDataFrame(data, DECLARED[name])


def write(spark, folder: str, **tables) -> str:
    """Write each given table (a list of tuples or a DataFrame) and empty copies of the others."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in DECLARED.items():
        data = tables.get(name, [])
        df = data if hasattr(data, "write") else spark.createDataFrame(data, schema)
        df.write.mode("overwrite").parquet(table_path(folder, name))
    return folder

"""Declared schemas of the source extracts and the target tables.

A :class:`TableSpec` holds what the target database declares for a table: its
column types, primary and unique keys, NOT NULL columns, string length limits,
defaults for omitted columns, foreign keys and the update-stamp column.  The
validation operators read these specs instead of relying on the storage layer,
because Parquet tables enforce none of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR, LONG, INT, SHORT, BOOL = T.StringType(), T.LongType(), T.IntegerType(), T.ShortType(), T.BooleanType()
TS, TS_NTZ = T.TimestampType(), T.TimestampNTZType()
STR_ARRAY, LONG_ARRAY = T.ArrayType(STR, True), T.ArrayType(LONG, True)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# --- source extracts -------------------------------------------------------

SRC_USER = _schema(
    ("UserId", LONG), ("CompanyId", LONG), ("UserTypeId", INT), ("Email", STR), ("Mobile", STR),
    ("IsPhoneVerified", BOOL), ("UserName", STR), ("Name", STR), ("PasswordHash", STR), ("Logo", STR),
    ("Production", INT), ("Activated", BOOL), ("RequiresTwoFactorAuth", BOOL),
    ("LastLoginTime", TS_NTZ), ("DateCreated", TS_NTZ), ("LastUpdateDate", TS_NTZ), ("JWCode", STR),
)

SRC_CONTROLLER = _schema(
    ("UnitId", LONG), ("SerialNo", INT), ("SIMCardNo", STR), ("AccManagerId", LONG), ("SystemID", STR),
    ("FirmwareVersion", STR), ("ControllerModel", STR), ("LinuxTimeZoneId", STR), ("ProductionStatus", INT),
    ("Activated", BOOL), ("DateCreated", TS_NTZ), ("DateLastUpdate", TS_NTZ), ("SiteLocation", STR),
    ("Suburb", STR), ("Barcode", STR), ("CustPO", STR), ("Serials", STR), ("Notes", STR),
)

SRC_ASSIGNMENT = _schema(
    ("SeqKey", LONG), ("UserId", LONG), ("UnitId", LONG), ("AccessLevel", INT),
    ("SendSMSAlarm", INT), ("SendEmailAlarm", STR),
)

MANUAL_COMPANY = _schema(
    ("CompanyId", LONG), ("CompanyName", STR), ("ManagerId", LONG), ("JwCode", STR), ("Desc", STR),
    ("Phone", STR), ("Email", STR), ("CompanyLogo", STR), ("CreatedAt", TS), ("UpdatedAt", TS),
)

SYNC_RUN = _schema(
    ("run_id", LONG), ("started_at", TS), ("finished_at", TS), ("ok", BOOL), ("error", STR),
)

SOURCES = {
    "src_user": SRC_USER,
    "src_controller": SRC_CONTROLLER,
    "src_assignment": SRC_ASSIGNMENT,
}


# --- target tables ---------------------------------------------------------

@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points at ``parent_key`` of ``parent``."""

    column: str
    parent: str
    parent_key: str
    on_delete: str  # "cascade" or "set_null"
    enforced: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    lengths: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)  # SQL literal per omitted column
    references: tuple[Reference, ...] = ()
    stamp: str | None = None  # column re-stamped with the run time on every update

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def keys(self) -> tuple[tuple[str, ...], ...]:
        """Primary key followed by the unique keys."""
        return (self.key,) + self.unique


USER = TableSpec(
    name="tgt_user",
    schema=_schema(
        ("UserId", LONG), ("CompanyId", LONG), ("Email", STR), ("EmailVerified", BOOL), ("Mobile", STR),
        ("MobileVerified", BOOL), ("Name", STR), ("PasswordHash", STR), ("Avatar", STR), ("Roles", STR_ARRAY),
        ("ManagedCompanyIds", LONG_ARRAY), ("Activated", BOOL), ("MfaEnabled", BOOL),
        ("LinkedProviders", STR_ARRAY), ("LastLoginTime", TS), ("CreatedAt", TS), ("UpdatedAt", TS),
    ),
    key=("UserId",),
    unique=(("Email",),),
    not_null=("UserId", "CompanyId", "Email", "Name", "PasswordHash", "Activated", "MfaEnabled",
              "LinkedProviders"),
    lengths={"Email": 100, "Mobile": 50, "Name": 100, "PasswordHash": 255, "Avatar": 255},
    defaults={"EmailVerified": "false", "Mobile": "'0000000000'", "MobileVerified": "false",
              "Roles": "array('Operator')", "Activated": "true", "MfaEnabled": "false",
              "LinkedProviders": "CAST(array() AS ARRAY<STRING>)", "CreatedAt": "now", "UpdatedAt": "now"},
    stamp="UpdatedAt",
)

COMPANY = TableSpec(
    name="tgt_company",
    schema=_schema(
        ("CompanyId", LONG), ("CompanyName", STR), ("ManagerId", LONG), ("JwCode", STR), ("Desc", STR),
        ("Phone", STR), ("Email", STR), ("CompanyLogo", STR), ("Activated", BOOL), ("CreatedAt", TS),
        ("UpdatedAt", TS),
    ),
    key=("CompanyId",),
    unique=(("CompanyName",),),
    not_null=("CompanyId", "CompanyName", "Activated"),
    lengths={"CompanyName": 200, "JwCode": 20, "Desc": 200, "Phone": 50, "Email": 100, "CompanyLogo": 500},
    defaults={"Phone": "'0000000000'", "CompanyLogo": "'YourLogoGoesToHere.JPG'", "Activated": "true",
              "CreatedAt": "now", "UpdatedAt": "now"},
    # The manager reference is not enforced by default: a full migration loads
    # users first and never restores this key.
    references=(Reference("ManagerId", "tgt_user", "UserId", "cascade", enforced=False),),
    stamp="UpdatedAt",
)

CONTROLLER = TableSpec(
    name="tgt_controller",
    schema=_schema(
        ("UnitId", LONG), ("SerialNo", INT), ("SimCardNo", STR), ("OwnerId", LONG), ("CompanyId", LONG),
        ("SystemId", STR), ("FirmwareVersion", STR), ("ModelType", STR), ("TimezoneId", STR), ("Status", INT),
        ("Activated", BOOL), ("DateCreated", TS), ("DateLastUpdated", TS), ("Creator", STR), ("Tags", STR_ARRAY),
        ("BillingEmail", STR), ("BarCode", STR), ("PoNumber", STR), ("SpareParts", STR), ("Notes", STR),
    ),
    key=("UnitId",),
    not_null=("UnitId", "SimCardNo", "SystemId", "Activated"),
    lengths={"SimCardNo": 50, "SystemId": 100, "FirmwareVersion": 50, "ModelType": 50, "TimezoneId": 50,
             "Creator": 255, "BillingEmail": 100, "BarCode": 50, "PoNumber": 50, "SpareParts": 200},
    defaults={"Activated": "false", "DateCreated": "now", "DateLastUpdated": "now"},
    references=(Reference("OwnerId", "tgt_user", "UserId", "set_null"),
                Reference("CompanyId", "tgt_company", "CompanyId", "set_null")),
    stamp="DateLastUpdated",
)

ASSIGNMENT = TableSpec(
    name="tgt_assignment",
    schema=_schema(
        ("Id", LONG), ("UserId", LONG), ("UnitId", LONG), ("Permission", SHORT), ("SendSmsAlarm", BOOL),
        ("SendEmailAlarm", BOOL), ("CreatedAt", TS), ("UpdatedAt", TS),
    ),
    key=("Id",),
    unique=(("UserId", "UnitId"),),
    not_null=("Id", "UserId", "UnitId", "Permission"),
    defaults={"Permission": "CAST(50 AS SMALLINT)", "SendSmsAlarm": "false", "SendEmailAlarm": "false",
              "CreatedAt": "now", "UpdatedAt": "now"},
    references=(Reference("UserId", "tgt_user", "UserId", "cascade"),
                Reference("UnitId", "tgt_controller", "UnitId", "cascade")),
    stamp="UpdatedAt",
)

IDENTITY = TableSpec(
    name="tgt_identity",
    schema=_schema(
        ("Id", STR), ("UserId", LONG), ("Provider", STR), ("ProviderUserId", STR), ("ProviderEmail", STR),
        ("ProviderEmailVerified", BOOL), ("LinkedAt", TS), ("LastUsedAt", TS),
    ),
    key=("Id",),
    unique=(("Provider", "ProviderUserId"),),
    not_null=("Id", "UserId", "Provider", "ProviderUserId"),
    lengths={"Provider": 50, "ProviderUserId": 255, "ProviderEmail": 100},
    defaults={"Id": "uuid", "LinkedAt": "now"},
    references=(Reference("UserId", "tgt_user", "UserId", "cascade"),),
)

MFA_FACTOR = TableSpec(
    name="tgt_mfa_factor",
    schema=_schema(
        ("Id", STR), ("UserId", LONG), ("FactorType", STR), ("IsEnabled", BOOL), ("IsVerified", BOOL),
        ("IsPrimary", BOOL), ("SecretEncrypted", STR), ("CreatedAt", TS), ("UpdatedAt", TS),
    ),
    key=("Id",),
    not_null=("Id", "UserId", "FactorType", "IsEnabled", "IsVerified", "IsPrimary"),
    lengths={"FactorType": 50},
    defaults={"Id": "uuid", "IsEnabled": "true", "IsVerified": "false", "IsPrimary": "false",
              "CreatedAt": "now", "UpdatedAt": "now"},
    references=(Reference("UserId", "tgt_user", "UserId", "cascade"),),
    stamp="UpdatedAt",
)

#: Target tables in load order: parents before children.
TARGETS: dict[str, TableSpec] = {
    s.name: s for s in (USER, COMPANY, CONTROLLER, ASSIGNMENT, IDENTITY, MFA_FACTOR)
}

WITH ma AS (
    SELECT SeqKey AS Id, UserId, UnitId, CAST(CASE WHEN AccessLevel = 0 THEN 0 ELSE 50 END AS SMALLINT) AS Permission,
        coalesce(SendSMSAlarm = 1, false) AS SendSmsAlarm, false AS SendEmailAlarm,
        TIMESTAMPTZ '2025-01-01 00:00:00+00' AS CreatedAt, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS UpdatedAt
    FROM (SELECT DISTINCT * FROM src_assignment)
)
SELECT * FROM ma

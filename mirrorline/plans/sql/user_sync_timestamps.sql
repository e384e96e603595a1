SELECT UserId, coalesce(timezone('UTC', DateCreated), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS CreatedAt,
    coalesce(timezone('UTC', LastUpdateDate), timezone('UTC', DateCreated), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS UpdatedAt
FROM src_user

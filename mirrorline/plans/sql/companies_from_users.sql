WITH prod AS (SELECT * FROM src_user WHERE Production = 1 AND CompanyId IS NOT NULL),
cw AS (
    SELECT *, row_number() OVER (PARTITION BY CompanyId ORDER BY UserId) AS crn,
        count(*) OVER (PARTITION BY CompanyId) AS candidates
    FROM prod
),
derived AS (
    SELECT CompanyId, UserName AS CompanyName, UserId AS ManagerId, nullif(JWCode, '') AS JwCode, UserName AS "Desc",
        nullif(Mobile, '') AS Phone, nullif(Email, '') AS Email,
        coalesce(nullif(Logo, ''), 'YourLogoGoesToHere.JPG') AS CompanyLogo, true AS Activated,
        timezone('UTC', DateCreated) AS CreatedAt, timezone('UTC', LastUpdateDate) AS UpdatedAt
    FROM cw WHERE crn = 1
)
SELECT CompanyId, UserId AS ManagerId, UserName AS CompanyName, candidates FROM cw WHERE crn = 1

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
),
manual_keyed AS (
    SELECT * EXCLUDE (mrn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CompanyId ORDER BY CompanyName, CreatedAt, Email) AS mrn
        FROM manual_company WHERE CompanyId IS NOT NULL) WHERE mrn = 1
),
with_keyed AS (
    SELECT CompanyId, CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, Activated, CreatedAt, UpdatedAt FROM derived
    UNION ALL
    SELECT CompanyId, CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, true, CreatedAt, UpdatedAt
    FROM manual_keyed WHERE CompanyId NOT IN (SELECT CompanyId FROM derived)
),
numbered AS (
    SELECT (SELECT coalesce(max(CompanyId), 0) FROM with_keyed)
            + row_number() OVER (ORDER BY CompanyName NULLS LAST, CreatedAt NULLS LAST, Email NULLS LAST,
                                 JwCode NULLS LAST, Phone NULLS LAST) AS CompanyId,
        CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, true AS Activated, CreatedAt, UpdatedAt
    FROM manual_company WHERE CompanyId IS NULL
),
companies AS (SELECT * FROM with_keyed UNION ALL SELECT * FROM numbered)
SELECT CompanyId, ManagerId FROM companies
WHERE ManagerId IS NOT NULL AND ManagerId NOT IN (SELECT UserId FROM src_user WHERE Email IS NOT NULL)

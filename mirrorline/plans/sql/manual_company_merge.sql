WITH manual_keyed AS (
    SELECT * EXCLUDE (mrn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CompanyId ORDER BY CompanyName, CreatedAt, Email) AS mrn
        FROM manual_company WHERE CompanyId IS NOT NULL) WHERE mrn = 1
),
with_keyed AS (
    SELECT CompanyId, CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, Activated, CreatedAt, UpdatedAt FROM tgt_company
    UNION ALL
    SELECT CompanyId, CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, true, CreatedAt, UpdatedAt
    FROM manual_keyed WHERE CompanyId NOT IN (SELECT CompanyId FROM tgt_company)
),
numbered AS (
    SELECT (SELECT coalesce(max(CompanyId), 0) FROM with_keyed)
            + row_number() OVER (ORDER BY CompanyName NULLS LAST, CreatedAt NULLS LAST, Email NULLS LAST,
                                 JwCode NULLS LAST, Phone NULLS LAST) AS CompanyId,
        CompanyName, ManagerId, JwCode, "Desc", Phone, Email, CompanyLogo, true AS Activated, CreatedAt, UpdatedAt
    FROM manual_company WHERE CompanyId IS NULL
),
companies AS (SELECT * FROM with_keyed UNION ALL SELECT * FROM numbered)
SELECT * FROM companies

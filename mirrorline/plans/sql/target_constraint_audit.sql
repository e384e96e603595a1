SELECT 'tgt_user.UserId' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_user WHERE UserId IS NOT NULL GROUP BY UserId) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_user.Email' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_user WHERE Email IS NOT NULL GROUP BY Email) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_company.CompanyId' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_company WHERE CompanyId IS NOT NULL GROUP BY CompanyId) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_company.CompanyName' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_company WHERE CompanyName IS NOT NULL GROUP BY CompanyName) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_controller.UnitId' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_controller WHERE UnitId IS NOT NULL GROUP BY UnitId) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_assignment.Id' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_assignment WHERE Id IS NOT NULL GROUP BY Id) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_assignment.UserId,UnitId' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_assignment WHERE UserId IS NOT NULL AND UnitId IS NOT NULL GROUP BY UserId, UnitId) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_identity.Id' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_identity WHERE Id IS NOT NULL GROUP BY Id) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_identity.Provider,ProviderUserId' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_identity WHERE Provider IS NOT NULL AND ProviderUserId IS NOT NULL GROUP BY Provider, ProviderUserId) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_mfa_factor.Id' AS constraint_name, coalesce((SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM tgt_mfa_factor WHERE Id IS NOT NULL GROUP BY Id) WHERE n > 1), 0) AS violations
UNION ALL
SELECT 'tgt_company.ManagerId', (SELECT count(*) FROM tgt_company WHERE ManagerId IS NOT NULL AND ManagerId NOT IN (SELECT UserId FROM tgt_user WHERE UserId IS NOT NULL))
UNION ALL
SELECT 'tgt_controller.OwnerId', (SELECT count(*) FROM tgt_controller WHERE OwnerId IS NOT NULL AND OwnerId NOT IN (SELECT UserId FROM tgt_user WHERE UserId IS NOT NULL))
UNION ALL
SELECT 'tgt_controller.CompanyId', (SELECT count(*) FROM tgt_controller WHERE CompanyId IS NOT NULL AND CompanyId NOT IN (SELECT CompanyId FROM tgt_company WHERE CompanyId IS NOT NULL))
UNION ALL
SELECT 'tgt_assignment.UserId', (SELECT count(*) FROM tgt_assignment WHERE UserId IS NOT NULL AND UserId NOT IN (SELECT UserId FROM tgt_user WHERE UserId IS NOT NULL))
UNION ALL
SELECT 'tgt_assignment.UnitId', (SELECT count(*) FROM tgt_assignment WHERE UnitId IS NOT NULL AND UnitId NOT IN (SELECT UnitId FROM tgt_controller WHERE UnitId IS NOT NULL))
UNION ALL
SELECT 'tgt_identity.UserId', (SELECT count(*) FROM tgt_identity WHERE UserId IS NOT NULL AND UserId NOT IN (SELECT UserId FROM tgt_user WHERE UserId IS NOT NULL))
UNION ALL
SELECT 'tgt_mfa_factor.UserId', (SELECT count(*) FROM tgt_mfa_factor WHERE UserId IS NOT NULL AND UserId NOT IN (SELECT UserId FROM tgt_user WHERE UserId IS NOT NULL))

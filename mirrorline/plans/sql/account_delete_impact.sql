WITH unlinked AS (
  SELECT m.ManagerId AS UserId, count(*) AS n
  FROM tgt_controller c JOIN tgt_company m ON c.CompanyId = m.CompanyId
  GROUP BY m.ManagerId)
SELECT u.UserId,
       (SELECT count(*) FROM tgt_company c WHERE c.ManagerId = u.UserId) AS companies,
       (SELECT count(*) FROM tgt_assignment a WHERE a.UserId = u.UserId) AS assignments,
       (SELECT count(*) FROM tgt_identity i WHERE i.UserId = u.UserId) AS identities,
       (SELECT count(*) FROM tgt_mfa_factor f WHERE f.UserId = u.UserId) AS mfa_factors,
       (SELECT count(*) FROM tgt_controller c WHERE c.OwnerId = u.UserId) AS controllers_unowned,
       coalesce((SELECT n FROM unlinked x WHERE x.UserId = u.UserId), 0) AS controllers_without_company
FROM tgt_user u

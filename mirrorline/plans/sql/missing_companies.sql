SELECT u.CompanyId, count(*) AS users,
  (SELECT count(*) FROM src_controller c JOIN src_user m ON m.UserId = c.AccManagerId WHERE m.CompanyId = u.CompanyId) AS controllers,
  min(u.UserId) FILTER (u.Production = 1) AS ManagerId,
  (arg_min(struct_pack(n := u.UserName), u.UserId) FILTER (u.Production = 1)).n AS CompanyName
FROM src_user u
WHERE u.CompanyId <> 0 AND u.CompanyId NOT IN (SELECT CompanyId FROM tgt_company)
GROUP BY u.CompanyId

SELECT UserId, CompanyId, UserName FROM src_user WHERE Production = 1

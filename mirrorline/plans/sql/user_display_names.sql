SELECT UserId, coalesce(nullif(UserName, ''), nullif(Name, ''), Email) AS name FROM src_user

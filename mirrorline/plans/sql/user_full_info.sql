SELECT UserId, CompanyId, Email, EmailVerified, Mobile, MobileVerified, Name, Avatar, Roles, ManagedCompanyIds,
    Activated, MfaEnabled, LinkedProviders, LastLoginTime, CreatedAt, UpdatedAt
FROM tgt_user

SELECT u.UserId, 'no_credential' AS problem FROM tgt_user u
WHERE u.Activated AND u.PasswordHash = '' AND NOT EXISTS (SELECT 1 FROM tgt_identity i WHERE i.UserId = u.UserId)
UNION ALL
SELECT u.UserId, 'no_factor' FROM tgt_user u
WHERE u.Activated AND u.MfaEnabled
    AND NOT EXISTS (SELECT 1 FROM tgt_mfa_factor f WHERE f.UserId = u.UserId AND f.IsEnabled AND f.IsVerified)
UNION ALL
SELECT u.UserId, 'factor_not_required' FROM tgt_user u
WHERE u.Activated AND u.MfaEnabled IS NOT TRUE
    AND EXISTS (SELECT 1 FROM src_user s WHERE s.UserId = u.UserId AND s.RequiresTwoFactorAuth)

SELECT a.UserId, u.Name AS UserName, u.Email AS UserEmail, a.UnitId, c.SystemId, c.SimCardNo,
    true AS ControllerActivated, a.Permission, a.CreatedAt AS AssignedAt
FROM tgt_assignment a JOIN tgt_user u ON u.UserId = a.UserId JOIN tgt_controller c ON c.UnitId = a.UnitId
WHERE u.Activated AND c.Activated

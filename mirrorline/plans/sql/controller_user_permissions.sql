SELECT a.Id, a.UserId, u.Name AS UserName, u.Email AS UserEmail, a.UnitId, c.SystemId, c.SimCardNo, a.Permission,
    a.SendSmsAlarm, a.SendEmailAlarm, a.CreatedAt, a.UpdatedAt
FROM tgt_assignment a JOIN tgt_user u ON u.UserId = a.UserId JOIN tgt_controller c ON c.UnitId = a.UnitId

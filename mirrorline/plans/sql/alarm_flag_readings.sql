SELECT DISTINCT SeqKey, coalesce(SendSMSAlarm = 1, false) AS sms_strict, coalesce(SendSMSAlarm = 1, false) AS sms_lenient,
    false AS email_strict, coalesce(SendEmailAlarm IN ('1', 'true'), false) AS email_lenient
FROM src_assignment

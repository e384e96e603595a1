SELECT 'tgt_company' AS table_name, coalesce(max(CompanyId), 0) + 1 AS next_id FROM tgt_company
UNION ALL SELECT 'tgt_assignment', coalesce(max(Id), 0) + 1 FROM tgt_assignment

WITH cm AS (
    SELECT c.*, u.CompanyId AS manager_company_id, u.Email AS manager_email
    FROM src_controller c
    LEFT JOIN src_user u ON u.UserId = c.AccManagerId AND c.AccManagerId <> 0
)
SELECT UnitId, AccManagerId, manager_company_id, manager_email FROM cm

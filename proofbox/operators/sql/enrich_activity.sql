-- Distinct events with device type, employee name and application role.
WITH e AS (SELECT DISTINCT ON (id) * FROM activity_logs)
SELECT e.id, e.action_type, e.created_at, e.employee_id, m.name AS employee_name,
       CASE WHEN m.id IS NULL THEN NULL
            WHEN lower(m.role) IN ('manager', 'owner') THEN 'manager'
            WHEN lower(m.role) = 'cashier' THEN 'cashier'
            WHEN lower(m.role) IN ('baker', 'decorator', 'driver', 'part-time') THEN 'kitchen'
            ELSE 'staff' END AS role,
       CASE WHEN e.source IN ('qr', 'mobile', 'kiosk') THEN e.source
            WHEN contains(lower(COALESCE(e.user_agent, '')), 'mobile') OR contains(lower(COALESCE(e.user_agent, '')), 'android')
              OR contains(lower(COALESCE(e.user_agent, '')), 'iphone') THEN 'mobile'
            WHEN contains(lower(COALESCE(e.user_agent, '')), 'tablet') OR contains(lower(COALESCE(e.user_agent, '')), 'ipad') THEN 'tablet'
            ELSE 'desktop' END AS device_type
FROM e LEFT JOIN employees m ON m.id = e.employee_id

-- Logins since 2025-06-23 00:00 UTC per device type.
WITH e AS (
  SELECT DISTINCT ON (id) * FROM activity_logs
  WHERE created_at >= TIMESTAMPTZ '2025-06-23 00:00:00+00' AND contains(lower(action_type), 'login')
)
SELECT CASE WHEN source IN ('qr', 'mobile', 'kiosk') THEN source
            WHEN contains(lower(COALESCE(user_agent, '')), 'mobile') OR contains(lower(COALESCE(user_agent, '')), 'android')
              OR contains(lower(COALESCE(user_agent, '')), 'iphone') THEN 'mobile'
            WHEN contains(lower(COALESCE(user_agent, '')), 'tablet') OR contains(lower(COALESCE(user_agent, '')), 'ipad') THEN 'tablet'
            ELSE 'desktop' END AS device_type,
       COUNT(*) AS logins
FROM e GROUP BY 1

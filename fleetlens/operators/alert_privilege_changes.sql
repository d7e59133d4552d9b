-- Privilege-change alert at the report time: any audit event in the 60 minutes before it.
WITH p AS (SELECT date_trunc('day', max(timezone('UTC', event_time))) + INTERVAL 1 DAY AS as_of FROM audit_obs)
SELECT '[ALERT] Privilege changes detected' AS subject, count(*) AS n,
       'Detected events: ' || CAST(count(*) AS VARCHAR) AS body
FROM audit_obs, p
WHERE timezone('UTC', event_time) >= p.as_of - INTERVAL 60 MINUTE
  AND timezone('UTC', event_time) < p.as_of
HAVING count(*) > 0

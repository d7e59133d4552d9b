-- The privilege-change alert at every half-hour tick: an event at t is counted at
-- the two ticks T with T - 60 minutes <= t < T.
WITH x AS (
  SELECT time_bucket(INTERVAL 30 MINUTE, timezone('UTC', event_time)) + to_minutes(CAST(30 * k AS BIGINT)) AS as_of
  FROM audit_obs, range(1, 3) r(k) WHERE event_time IS NOT NULL
)
SELECT as_of, '[ALERT] Privilege changes detected' AS subject, count(*) AS n,
       'Detected events: ' || CAST(count(*) AS VARCHAR) AS body
FROM x GROUP BY as_of

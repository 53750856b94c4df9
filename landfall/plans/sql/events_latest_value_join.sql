-- The expiring latest-value join over events as two as-of joins: each purchase with
-- the latest signup at or before it, each signup with the latest purchase before it,
-- kept when that partner is less than six hours old.
WITH s AS (SELECT user_id, ts, event_id FROM events WHERE event_type = 'signup'),
     p AS (SELECT user_id, ts, event_id FROM events WHERE event_type = 'purchase')
SELECT p.user_id, p.event_id AS purchase_event_id, s.event_id AS signup_event_id,
       p.ts AS emitted_at, 'purchase' AS trigger
FROM p ASOF JOIN s ON p.user_id = s.user_id AND p.ts >= s.ts
WHERE p.ts - s.ts < INTERVAL 6 HOURS
UNION ALL
SELECT s.user_id, p.event_id, s.event_id, s.ts, 'signup'
FROM s ASOF JOIN p ON s.user_id = p.user_id AND s.ts > p.ts
WHERE s.ts - p.ts < INTERVAL 6 HOURS

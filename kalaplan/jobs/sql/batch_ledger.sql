-- Current state of each started run; blank types on starts, blank statuses and finishes of unstarted runs are refused.
WITH e AS (SELECT batch_id, event_id, event_at, message, upper(trim(status)) AS st, upper(trim(batch_type)) AS ty
           FROM batch_events),
     acc AS (SELECT *, st = 'RUNNING' AND COALESCE(length(ty), 0) > 0 AS is_start FROM e
             WHERE (st = 'RUNNING' AND COALESCE(length(ty), 0) > 0) OR (st <> 'RUNNING' AND COALESCE(length(st), 0) > 0)),
     starts AS (SELECT batch_id, MIN(event_at) AS started_at, arg_min(ty, (event_at, event_id)) AS batch_type
                FROM acc WHERE is_start GROUP BY batch_id),
     last AS (SELECT batch_id, arg_max(st, (event_at, event_id)) AS status, arg_max(event_at, (event_at, event_id)) AS at,
                     arg_max(message, (event_at, event_id)) AS message
              FROM acc WHERE batch_id IN (SELECT batch_id FROM starts) GROUP BY batch_id)
SELECT s.batch_id, s.batch_type, s.started_at, CASE WHEN l.status <> 'RUNNING' THEN l.at END AS finished_at,
       l.status, l.message
FROM starts s JOIN last l USING (batch_id)

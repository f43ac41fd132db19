WITH marked AS (
    SELECT user_id, ts, event_type,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS begins
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked),
views AS (
    SELECT *, min(ts) FILTER (event_type = 'view') OVER v AS first_view, min(ts) OVER v AS began
    FROM numbered WINDOW v AS (PARTITION BY user_id, visit)),
clicks AS (
    SELECT *, min(ts) FILTER (event_type = 'click' AND ts > first_view) OVER (PARTITION BY user_id, visit) AS first_click FROM views),
visits AS (
    SELECT user_id, visit, min(began) AS began, min(first_view) AS viewed, min(first_click) AS clicked,
           max(ts) FILTER (event_type = 'purchase' AND ts > first_click) AS purchased
    FROM clicks GROUP BY 1, 2)
SELECT CAST(began AS DATE) AS visit_day, count(*) AS visits, count(viewed) AS viewed, count(clicked) AS clicked, count(purchased) AS purchased
FROM visits GROUP BY 1

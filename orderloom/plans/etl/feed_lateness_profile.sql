WITH lateness AS (
    SELECT
        max(order_purchase_timestamp) OVER (ORDER BY event_offset) AS newest,
        ceil((epoch(newest) - epoch(order_purchase_timestamp)) / 86400)::INTEGER AS days_late
    FROM decoded_events
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    days_late,
    count(*) AS messages,
    (SELECT avg((other.days_late > own.days_late)::INTEGER) FROM lateness AS other) AS share_at_risk
FROM lateness AS own
GROUP BY days_late

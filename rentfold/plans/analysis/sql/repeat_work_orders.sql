-- uses: accepted_work_orders
WITH closures AS (
    SELECT unit_id, work_order_id AS closed_id, closed_date, closed_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS opened_date
    FROM accepted_work_orders
), daily AS (
    SELECT unit_id, opened_date, count(*) AS closures, max({closed_date: closed_date, id: closed_id}) AS latest
    FROM closures
    GROUP BY ALL
)
SELECT work_order_id, unit_id, opened_date, closures AS recent_closures, latest.id AS previous_work_order_id,
       (opened_date - latest.closed_date)::INTEGER AS days_since_closure
FROM accepted_work_orders JOIN daily USING (unit_id, opened_date)

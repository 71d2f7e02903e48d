-- uses: unit_month_snapshot
WITH RECURSIVE rates AS (
    SELECT a.property_id,
           coalesce(avg(b.occupied) FILTER (a.occupied = 0), 0) AS move_in_rate,
           coalesce(avg(1 - b.occupied) FILTER (a.occupied = 1), 0) AS move_out_rate,
           avg(a.occupied) FILTER (a.month = '2026-06-01') AS projected_occupancy
    FROM unit_month_snapshot a LEFT JOIN unit_month_snapshot b ON b.unit_id = a.unit_id AND b.month = a.month_end + 1
    GROUP BY ALL
), steps AS (
    SELECT property_id, DATE '2026-06-01' AS month, move_in_rate, move_out_rate, projected_occupancy FROM rates
    UNION ALL
    SELECT property_id, last_day(month) + 1, move_in_rate, move_out_rate,
           projected_occupancy * (1 - move_out_rate) + (1 - projected_occupancy) * move_in_rate
    FROM steps
    WHERE month < '2027-06-01'
)
FROM steps WHERE month > '2026-06-01'

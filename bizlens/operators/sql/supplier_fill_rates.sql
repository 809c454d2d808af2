WITH p AS (
  SELECT DISTINCT * FROM purchase_lines WHERE promised_date <= DATE '2026-06-15' AND quantity_ordered > 0
),
u AS (
  SELECT p.*, (SELECT coalesce(sum(quantity_shipped), 0) FROM (SELECT DISTINCT * FROM supplier_shipments) s
               WHERE s.purchase_line_id = p.purchase_line_id AND s.shipped_date <= p.promised_date) AS shipped
  FROM p
)
SELECT lower(rtrim(supplier_code)) AS supplier_code, CAST(date_trunc('month', promised_date) AS DATE) AS month,
       count(*) AS lines, sum(quantity_ordered) AS ordered_units,
       sum(least(greatest(shipped, 0), quantity_ordered)) AS on_time_units,
       sum(least(greatest(shipped, 0), quantity_ordered)) / sum(quantity_ordered) AS fill_rate
FROM u GROUP BY ALL

WITH b AS (SELECT batch_id, min(received_at) AS first_at, max(received_at) AS last_at FROM line_feed GROUP BY batch_id)
SELECT f.batch_id, f.received_at, count(*) AS row_count,
       count(*) FILTER (WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0) AS clean_rows,
       count(*) - count(*) FILTER (WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0) AS rejected_rows,
       count(*) FILTER (WHERE InvoiceDate < b.first_at - INTERVAL 8 DAY) AS late_rows,
       count(DISTINCT InvoiceNo) AS invoices, f.received_at < max(b.last_at) AS superseded
FROM line_feed f JOIN b USING (batch_id)
GROUP BY f.batch_id, f.received_at

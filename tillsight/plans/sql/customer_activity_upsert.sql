WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
feed_latest AS (
  SELECT f.* FROM line_feed f
  JOIN (SELECT batch_id, max(received_at) AS received_at FROM line_feed GROUP BY batch_id) l USING (batch_id, received_at)
),
feed_clean AS (
  SELECT batch_id, received_at, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM feed_latest
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
alllines AS (
  SELECT CAST(NULL AS BIGINT) AS batch_id, CustomerID, InvoiceNo, InvoiceDate, TotalAmount FROM clean
  UNION ALL SELECT batch_id, CustomerID, InvoiceNo, InvoiceDate, TotalAmount FROM feed_clean
)
SELECT CustomerID, min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase, count(DISTINCT InvoiceNo) AS invoices,
       count(*) AS lines, CAST(sum(TotalAmount) AS DOUBLE) AS spend, max(batch_id) AS last_batch_id
FROM alllines GROUP BY CustomerID

WITH feed_latest AS (
  SELECT f.* FROM line_feed f
  JOIN (SELECT batch_id, max(received_at) AS received_at FROM line_feed GROUP BY batch_id) l USING (batch_id, received_at)
),
feed_clean AS (
  SELECT batch_id, received_at, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM feed_latest
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
)
SELECT * FROM feed_clean

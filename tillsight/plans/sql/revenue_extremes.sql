WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
monthly AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS ds, CAST(sum(TotalAmount) AS DOUBLE) AS y FROM clean GROUP BY 1)
SELECT (SELECT ds FROM monthly ORDER BY y DESC, ds LIMIT 1) AS peak_month, (SELECT max(y) FROM monthly) AS peak_revenue,
       (SELECT ds FROM monthly ORDER BY y, ds LIMIT 1) AS low_month, (SELECT min(y) FROM monthly) AS low_revenue

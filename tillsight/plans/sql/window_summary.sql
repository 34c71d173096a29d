WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
tagged AS (
  SELECT CASE WHEN InvoiceDate <= TIMESTAMP '2011-09-30 00:00:00' THEN 'feature'
              WHEN InvoiceDate >= TIMESTAMP '2011-10-01 00:00:00' THEN 'label' END AS window_name, *
  FROM clean
)
SELECT w.window_name, count(t.window_name) AS lines, count(DISTINCT t.CustomerID) AS customers,
       min(t.InvoiceDate) AS first_date, max(t.InvoiceDate) AS last_date
FROM (VALUES ('feature'), ('label')) AS w(window_name) LEFT JOIN tagged t ON t.window_name = w.window_name
GROUP BY w.window_name

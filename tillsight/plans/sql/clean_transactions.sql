WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
)
SELECT * FROM clean

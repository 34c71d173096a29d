SELECT CAST(row_number() OVER (ORDER BY InvoiceDate NULLS FIRST, InvoiceNo NULLS FIRST, StockCode NULLS FIRST,
              Description NULLS FIRST, Quantity NULLS FIRST, UnitPrice NULLS FIRST, CustomerID NULLS FIRST, Country NULLS FIRST) AS INTEGER) AS position,
       InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines
ORDER BY position
LIMIT 5

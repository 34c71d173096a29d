SELECT * FROM (VALUES
  ('InvoiceNo', (SELECT count(*) FILTER (WHERE InvoiceNo IS NULL) FROM invoice_lines)),
  ('StockCode', (SELECT count(*) FILTER (WHERE StockCode IS NULL) FROM invoice_lines)),
  ('Description', (SELECT count(*) FILTER (WHERE Description IS NULL) FROM invoice_lines)),
  ('Quantity', (SELECT count(*) FILTER (WHERE Quantity IS NULL) FROM invoice_lines)),
  ('InvoiceDate', (SELECT count(*) FILTER (WHERE InvoiceDate IS NULL) FROM invoice_lines)),
  ('UnitPrice', (SELECT count(*) FILTER (WHERE UnitPrice IS NULL) FROM invoice_lines)),
  ('CustomerID', (SELECT count(*) FILTER (WHERE CustomerID IS NULL) FROM invoice_lines)),
  ('Country', (SELECT count(*) FILTER (WHERE Country IS NULL) FROM invoice_lines))
) AS t(column_name, null_count)

SELECT * FROM (VALUES
  ('InvoiceNo', (SELECT count(DISTINCT InvoiceNo) FROM invoice_lines)),
  ('StockCode', (SELECT count(DISTINCT StockCode) FROM invoice_lines)),
  ('Description', (SELECT count(DISTINCT Description) FROM invoice_lines)),
  ('Quantity', (SELECT count(DISTINCT Quantity) FROM invoice_lines)),
  ('InvoiceDate', (SELECT count(DISTINCT InvoiceDate) FROM invoice_lines)),
  ('UnitPrice', (SELECT count(DISTINCT UnitPrice) FROM invoice_lines)),
  ('CustomerID', (SELECT count(DISTINCT CustomerID) FROM invoice_lines)),
  ('Country', (SELECT count(DISTINCT Country) FROM invoice_lines))
) AS t(column_name, distinct_count)

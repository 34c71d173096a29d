SELECT column_name, CAST(position AS INTEGER) AS position, data_type, (SELECT count(*) FROM invoice_lines) AS row_count
FROM (VALUES ('InvoiceNo', 1, 'string'), ('StockCode', 2, 'string'), ('Description', 3, 'string'),
             ('Quantity', 4, 'bigint'), ('InvoiceDate', 5, 'timestamp_ntz'), ('UnitPrice', 6, 'decimal(18,4)'),
             ('CustomerID', 7, 'string'), ('Country', 8, 'string')) AS t(column_name, position, data_type)

SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0) AS clean_rows,
       count(*) - count(*) FILTER (WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0) AS removed_rows,
       count(*) FILTER (WHERE CustomerID IS NULL) AS missing_customer,
       count(*) FILTER (WHERE Description IS NULL) AS missing_description,
       count(*) FILTER (WHERE Quantity IS NULL OR Quantity <= 0) AS bad_quantity,
       count(*) FILTER (WHERE UnitPrice IS NULL OR UnitPrice <= 0) AS bad_price,
       count(*) FILTER (WHERE starts_with(InvoiceNo, 'C')) AS cancellation_rows
FROM invoice_lines

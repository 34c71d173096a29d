SELECT *, CASE WHEN CustomerID IS NULL THEN 'missing_customer'
               WHEN Description IS NULL THEN 'missing_description'
               WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity'
               ELSE 'bad_price' END AS reason
FROM invoice_lines
WHERE NOT coalesce(CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0, false)

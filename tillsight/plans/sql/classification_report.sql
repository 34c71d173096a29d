WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
feat AS (SELECT * FROM clean WHERE InvoiceDate <= TIMESTAMP '2011-09-30 00:00:00'),
labelled AS (SELECT DISTINCT CustomerID FROM clean WHERE InvoiceDate >= TIMESTAMP '2011-10-01 00:00:00'),
base AS (
  SELECT CustomerID,
         (epoch_us(TIMESTAMP '2011-10-01 00:00:00') - epoch_us(max(InvoiceDate))) // 86400000000 AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency,
         CAST(sum(TotalAmount) AS DOUBLE) AS Monetary,
         count(DISTINCT StockCode) AS UniqueProducts,
         (epoch_us(max(InvoiceDate)) - epoch_us(min(InvoiceDate))) // 86400000000 AS PurchaseSpread,
         CAST(sum(TotalAmount) AS DOUBLE) / count(*) AS AvgOrderValue,
         count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceDate BETWEEN TIMESTAMP '2011-01-01' AND TIMESTAMP '2011-03-31') AS Q1_Orders,
         count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceDate BETWEEN TIMESTAMP '2011-04-01' AND TIMESTAMP '2011-06-30') AS Q2_Orders,
         count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceDate BETWEEN TIMESTAMP '2011-07-01' AND TIMESTAMP '2011-09-30') AS Q3_Orders
  FROM feat GROUP BY CustomerID
),
cust AS (
  SELECT b.CustomerID, CAST(Recency AS BIGINT) AS Recency, CAST(Frequency AS BIGINT) AS Frequency, Monetary,
         CAST(UniqueProducts AS BIGINT) AS UniqueProducts, CAST(PurchaseSpread AS BIGINT) AS PurchaseSpread,
         AvgOrderValue, ln(1 + Monetary) AS LogMonetary, ln(1 + AvgOrderValue) AS LogAvgOrderValue,
         CAST(Frequency = 1 AS INTEGER) AS IsOneTimeBuyer,
         CASE WHEN Frequency > 1 THEN PurchaseSpread / (Frequency - 1) ELSE 0.0 END AS AvgDaysBetweenPurchases,
         CAST(Q1_Orders AS BIGINT) AS Q1_Orders, CAST(Q2_Orders AS BIGINT) AS Q2_Orders, CAST(Q3_Orders AS BIGINT) AS Q3_Orders,
         CAST(Q3_Orders - Q1_Orders AS BIGINT) AS PurchaseTrend, CAST(Q3_Orders > 0 AS INTEGER) AS ActiveInQ3,
         CAST(CASE WHEN l.CustomerID IS NULL THEN 1 ELSE 0 END AS INTEGER) AS Churn
  FROM base b LEFT JOIN labelled l ON b.CustomerID = l.CustomerID
),
scored AS (SELECT Churn, Recency / (Recency + 180.0) AS score, CAST(Recency / (Recency + 180.0) > 0.5 AS INTEGER) AS predicted FROM cust),
c AS (
  SELECT CAST(count(*) FILTER (WHERE Churn = 0 AND predicted = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE Churn = 0 AND predicted = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE Churn = 1 AND predicted = 0) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE Churn = 1 AND predicted = 1) AS DOUBLE) AS tp
  FROM scored
),
m AS (
  SELECT *, CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
            CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
            tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS total
  FROM c
),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT 'Active' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'Churned', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0 ELSE (tn + tp) / total END, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN total = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / total END,
                 CASE WHEN total = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / total END,
                 CASE WHEN total = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / total END, CAST(total AS BIGINT) FROM f

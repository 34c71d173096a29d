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
pos AS (SELECT score FROM scored WHERE Churn = 1),
neg AS (SELECT score FROM scored WHERE Churn = 0),
cnt AS (SELECT (SELECT count(*) FROM pos) AS P, (SELECT count(*) FROM neg) AS N),
wins AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w FROM pos p, neg n)
SELECT CASE WHEN P > 0 AND N > 0 THEN w / (P * N) END AS auc, P AS positives, N AS negatives FROM cnt, wins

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
owned AS (SELECT DISTINCT c.CustomerID, c.Description AS item FROM clean c JOIN cust USING (CustomerID)),
owners AS (SELECT item, count(*) AS n FROM owned GROUP BY item),
co AS (SELECT a.item, b.item AS other, count(*) AS common_buyers FROM owned a JOIN owned b ON a.CustomerID = b.CustomerID AND a.item <> b.item GROUP BY 1, 2),
sim AS (SELECT co.item, co.other, co.common_buyers, co.common_buyers / sqrt(CAST(o1.n AS DOUBLE) * o2.n) AS similarity
        FROM co JOIN owners o1 ON o1.item = co.item JOIN owners o2 ON o2.item = co.other),
basket AS (SELECT CustomerID, count(*) AS size FROM owned GROUP BY CustomerID),
cand AS (
  SELECT b.CustomerID, o.item
  FROM basket b JOIN owners o ON true
  WHERE NOT EXISTS (SELECT 1 FROM owned x WHERE x.CustomerID = b.CustomerID AND x.item = o.item)
),
scored AS (
  SELECT c.CustomerID, c.item, coalesce(sum(s.similarity), 0.0) / max(b.size) AS score
  FROM cand c JOIN basket b USING (CustomerID)
  LEFT JOIN owned w ON w.CustomerID = c.CustomerID
  LEFT JOIN sim s ON s.item = w.item AND s.other = c.item
  GROUP BY c.CustomerID, c.item
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY round(score, 9) DESC, item) AS rank FROM scored),
segs AS (SELECT CustomerID, Frequency, CASE least(Frequency, 4) WHEN 1 THEN 'Lost' WHEN 2 THEN 'At-Risk' WHEN 3 THEN 'Loyal' ELSE 'Champions' END AS SegmentName FROM cust),
segtop AS (
  SELECT SegmentName, item, BuyerCount, row_number() OVER (PARTITION BY SegmentName ORDER BY BuyerCount DESC, item) AS rank
  FROM (SELECT s.SegmentName, o.item, count(DISTINCT o.CustomerID) AS BuyerCount FROM owned o JOIN segs s USING (CustomerID) GROUP BY 1, 2)
),
personal AS (SELECT r.CustomerID, r.rank, r.item FROM ranked r JOIN segs USING (CustomerID) WHERE r.rank <= 5 AND segs.Frequency >= 2),
recs AS (
  SELECT p.CustomerID, s.SegmentName, CAST(p.rank AS INTEGER) AS Rank, p.item AS Recommended, 'Collaborative Filtering' AS Method
  FROM personal p JOIN segs s USING (CustomerID)
  UNION ALL
  SELECT s.CustomerID, s.SegmentName, CAST(t.rank AS INTEGER), t.item, 'Segment Fallback'
  FROM segs s JOIN segtop t ON t.SegmentName = s.SegmentName AND t.rank <= 5
  WHERE s.CustomerID NOT IN (SELECT CustomerID FROM personal)
)
SELECT * FROM recs

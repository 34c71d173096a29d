WITH clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS CustomerID, Country,
         CAST(Quantity * UnitPrice AS DECIMAL(18, 4)) AS TotalAmount
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0
),
monthly AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS ds, CAST(sum(TotalAmount) AS DOUBLE) AS y FROM clean GROUP BY ALL),
train AS (SELECT * FROM monthly WHERE ds < DATE '2011-12-01'),
firsts AS (SELECT min(ds) AS t0, max(ds) AS last_ds, count(*) AS n FROM train GROUP BY ALL),
timed AS (SELECT tr.*, f.t0, CAST(tr.ds - f.t0 AS DOUBLE) AS t FROM train tr JOIN firsts f ON true),
fit AS (SELECT regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM timed GROUP BY ALL),
sse AS (SELECT sum((tm.y - (ft.a + ft.b * tm.t)) ^ 2) AS sse FROM timed tm JOIN fit ft ON true GROUP BY ALL),
params AS (
  SELECT f.*, ft.a, ft.b, sqrt(s.sse / f.n) AS sigma
  FROM firsts f JOIN fit ft ON true JOIN sse s ON true
),
cal AS (
  SELECT ds FROM train
  UNION ALL SELECT CAST(last_ds + to_months(h) AS DATE) FROM firsts, range(1, 5) AS r(h)
),
fc AS (
  SELECT cal.*, CASE WHEN p.n >= 2 THEN p.a + p.b * CAST(cal.ds - p.t0 AS DOUBLE) END AS yhat, p.sigma
  FROM cal JOIN params p ON true
),
forecast AS (
  SELECT ds AS Month,
         CASE WHEN yhat < 0 THEN 0.0 ELSE yhat END AS Forecast_Revenue,
         CASE WHEN yhat - 1.959964 * sigma < 0 THEN 0.0 ELSE yhat - 1.959964 * sigma END AS Lower_Bound,
         CASE WHEN yhat + 1.959964 * sigma < 0 THEN 0.0 ELSE yhat + 1.959964 * sigma END AS Upper_Bound
  FROM fc
)
SELECT coalesce(m.ds, f.Month) AS Month, m.y AS Actual, f.Forecast_Revenue AS Forecast, f.Lower_Bound AS Lower, f.Upper_Bound AS Upper
FROM monthly m FULL OUTER JOIN forecast f ON m.ds = f.Month

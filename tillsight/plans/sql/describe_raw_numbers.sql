SELECT 'Quantity' AS column_name, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST(Quantity AS DOUBLE) AS x FROM invoice_lines)
UNION ALL
SELECT 'UnitPrice' AS column_name, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST(UnitPrice AS DOUBLE) AS x FROM invoice_lines)

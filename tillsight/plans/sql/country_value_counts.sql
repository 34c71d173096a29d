SELECT Country, count(*) AS line_count,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Country) AS INTEGER) AS rank
FROM invoice_lines WHERE Country IS NOT NULL GROUP BY Country

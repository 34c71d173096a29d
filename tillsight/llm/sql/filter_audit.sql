-- What five document filters remove from each source, in every order
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS first_id
    FROM documents
),
failures AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           concat(CASE WHEN len(words) < 200 THEN 'A' ELSE '' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END,
                  CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 'C' ELSE '' END,
                  CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END,
                  CASE WHEN first_id < doc_id THEN 'E' ELSE '' END) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
combinations AS (
    SELECT part, failed, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic
    FROM failures GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (
    SELECT filter_order, step::INT AS step, substring(filter_order, step, 1) AS own,
           '[' || substring(filter_order, 1, step - 1) || '.]' AS before
    FROM orders, range(1, 6) AS r(step)
),
outcomes AS (
    SELECT part, filter_order, step, own, failed, n, good, toxic,
           contains(failed, own) AS fails, regexp_matches(failed, before) AS gone
    FROM combinations, steps
),
counted AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT fails AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (fails AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (fails AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (failed = own), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM outcomes GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM counted

WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT letter FROM letters
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter, left(filter_order, step - 1) AS earlier
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        if(len(words) < 200, 'A', '')
            || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
            || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', '')
            || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
            || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts
),
applied AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') != failed AS gone FROM judged, steps
),
counted AS (
    SELECT part, filter_order, step, letter AS "filter",
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, "filter"))::BIGINT AS shapley FROM counted

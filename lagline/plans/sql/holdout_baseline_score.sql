-- with: season_sales
WITH predicted AS (
    SELECT store_nbr, if(perishable = 1, 1.25, 1)::double AS weight,
           ln(1 + unit_sales) - ln(1 + coalesce(
               avg(unit_sales) FILTER (dataset = 'train') OVER (PARTITION BY store_nbr, item_nbr),
               avg(unit_sales) FILTER (dataset = 'train') OVER (PARTITION BY store_nbr), 0)) AS gap
    FROM season_sales LEFT JOIN catalog_items USING (item_nbr)
    QUALIFY dataset = 'holdout'
)
SELECT store_nbr, count(*) AS holdout_rows, sqrt(sum(weight * gap * gap) / sum(weight)) AS score,
       (SELECT sqrt(sum(weight * gap * gap) / sum(weight)) FROM predicted) AS chain_score
FROM predicted GROUP BY store_nbr

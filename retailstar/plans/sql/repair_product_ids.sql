, unknown AS (
    SELECT product_id AS unknown_id, count(*) AS lines FROM transaction_lines
    WHERE product_id NOT IN (SELECT product_id FROM product_master) GROUP BY 1),
pairs AS (
    SELECT unknown_id, product_id AS candidate_id FROM unknown, (SELECT DISTINCT product_id FROM product_master)
    WHERE levenshtein(unknown_id, product_id) = 1)
SELECT unknown_id, candidate_id, count(candidate_id) OVER (PARTITION BY unknown_id) AS candidates, lines
FROM unknown LEFT JOIN pairs USING (unknown_id)

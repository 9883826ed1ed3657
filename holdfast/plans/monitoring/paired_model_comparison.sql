WITH cases AS (
    SELECT * FROM {{judged_scores}}
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, customer_id, scored_at, churned ORDER BY score_id DESC) = 1
), shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, churned, a.score AS a, b.score AS b
    FROM cases a JOIN cases b USING (customer_id, scored_at, churned)
    WHERE a.model_name < b.model_name
), counted AS (
    SELECT *, sum(churned) OVER pair AS p, sum(1 - churned) OVER pair AS n,
           sum(1 - churned) OVER (pair ORDER BY a) - sum(1 - churned) OVER tied_a / 2 AS below_a,
           sum(1 - churned) OVER (pair ORDER BY b) - sum(1 - churned) OVER tied_b / 2 AS below_b,
           sum(churned) OVER (pair ORDER BY a DESC) - sum(churned) OVER tied_a / 2 AS above_a,
           sum(churned) OVER (pair ORDER BY b DESC) - sum(churned) OVER tied_b / 2 AS above_b
    FROM shared
    WINDOW pair AS (PARTITION BY model_a, model_b),
           tied_a AS (PARTITION BY model_a, model_b, a), tied_b AS (PARTITION BY model_a, model_b, b)
)
SELECT model_a, model_b, p::BIGINT AS n_churned, n::BIGINT AS n_retained,
       avg(below_a / n) FILTER (churned = 1) AS auc_a, avg(below_b / n) FILTER (churned = 1) AS auc_b,
       sqrt(var_samp((below_a - below_b) / n) FILTER (churned = 1) / p
            + var_samp((above_a - above_b) / p) FILTER (churned = 0) / n) AS std_error
FROM counted
WHERE p >= 2 AND n >= 2
GROUP BY model_a, model_b, p, n

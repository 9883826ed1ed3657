SELECT row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, category NULLS LAST)::INTEGER AS rank, *
FROM {{churn_by_category}}
QUALIFY rank <= 10

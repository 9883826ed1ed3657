SELECT model_name, auc, n_churned + n_retained AS n_rows
FROM {{roc_auc_by_model}} a
WHERE auc > 0
ORDER BY auc DESC, (SELECT min(scored_at) FROM score_log l WHERE l.model_name = a.model_name), model_name
LIMIT 1

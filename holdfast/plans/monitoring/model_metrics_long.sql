SELECT model_name, 'AUC' AS metric, auc AS metric_value, n_churned + n_retained AS n_rows FROM {{roc_auc_by_model}}
UNION ALL
SELECT model_name, unnest(['Accuracy', 'F1']), unnest([accuracy, f1]), tp + fp + fn + tn FROM {{classification_metrics}}

SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL AND churned IN (0, 1)

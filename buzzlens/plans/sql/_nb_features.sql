SELECT c.label, f.feature, ln((coalesce(x.w_cf, 0) + 1.0) / (c.W_c + 1048576.0)) AS log_theta
FROM /*NB_CLASSES*/ c
CROSS JOIN (SELECT DISTINCT feature FROM /*NB_WEIGHTS*/ y) f
LEFT JOIN (SELECT label, feature, sum(weight) AS w_cf FROM /*NB_WEIGHTS*/ z GROUP BY 1, 2) x
  ON x.label = c.label AND x.feature = f.feature

SELECT c.label, ln((c.n_c + 1.0) / (t.N + t.C)) AS log_prior,
       ln(1.0 / (coalesce(w.W_c, 0) + 1048576.0)) AS log_unseen, coalesce(w.W_c, 0) AS W_c
FROM (SELECT label, count(*) AS n_c FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL GROUP BY label) c
CROSS JOIN (SELECT count(*) AS N, count(DISTINCT label) AS C FROM labelled_texts WHERE label IS NOT NULL AND text IS NOT NULL) t
LEFT JOIN (SELECT label, sum(weight) AS W_c FROM /*NB_WEIGHTS*/ x GROUP BY label) w ON w.label = c.label

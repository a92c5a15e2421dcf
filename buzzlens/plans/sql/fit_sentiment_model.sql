-- Multinomial Naive Bayes on TF-IDF of '@' terms of all labelled texts.
SELECT f.label, f.feature, f.log_theta, c.log_prior, c.log_unseen
FROM /*NB_FEATURES*/ f JOIN /*NB_CLASSES*/ c ON c.label = f.label

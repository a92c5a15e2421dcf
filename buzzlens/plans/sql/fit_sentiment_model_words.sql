-- Multinomial Naive Bayes on TF-IDF of normalised word terms of all labelled texts.
SELECT f.label, f.feature, f.log_theta, c.log_prior, c.log_unseen
FROM /*WORD_NB_FEATURES*/ f JOIN /*WORD_NB_CLASSES*/ c ON c.label = f.label

-- The model a stream publishes after seeing every labelled text.
SELECT f.label, f.feature, f.log_theta, c.log_prior, c.log_unseen
FROM /*NB_FEATURES*/ f JOIN /*NB_CLASSES*/ c ON c.label = f.label

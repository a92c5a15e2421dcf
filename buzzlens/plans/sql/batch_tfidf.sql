-- '@'-term weights of each distinct message with IDF refitted per arrival minute.
SELECT batch_id, message_id, feature, tf, weight FROM /*ARRIVAL_WEIGHTS*/ w

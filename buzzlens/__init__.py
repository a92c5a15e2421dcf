"""buzzlens: keyword tracking analytics over short-message streams, on Spark.

Given a watchlist of keywords, buzzlens selects the messages that mention each
keyword, cuts them into time batches, classifies their sentiment with hashed
TF-IDF and multinomial Naive Bayes, finds the words that most often accompany
each keyword, and rolls the results up into message counts, positive ratios and
related-word rankings.  The same DataFrame operators serve batch backfills and
Structured Streaming jobs.

Layout:
    sources/    table schemas, readers, parsers of stored text, sinks
    functions/  column expressions (tokenising, normalising, hashing, parsing)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end batch jobs, one function per job
    streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"

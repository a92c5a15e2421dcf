"""TF-IDF and Naive Bayes agree with Spark MLlib on the same feature indices."""

import math

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from buzzlens.functions.text import NUM_FEATURES
from buzzlens.operators import sentiment as nb
from buzzlens.sources.tables import read_table


def test_tfidf_and_naive_bayes_agree_with_mllib(spark, data_dir):
    labelled = read_table(spark, f"{data_dir}/sf0.01", "labelled_texts")
    records = nb.training_records(labelled)
    labels = nb.class_labels(records)
    tf = nb.term_frequencies(records, [], "text_id", "mention", extra_cols=["label"])
    weighted = nb.batch_tfidf(tf, records, [])
    classes, features = nb.fit_naive_bayes(weighted, records, labels)

    rows = (tf.groupBy("text_id", "label")
            .agg(F.collect_list(F.struct("feature", "tf")).alias("f")).collect())
    vectors = spark.createDataFrame(
        [(r["text_id"], r["label"],
          SparseVector(NUM_FEATURES, sorted((e["feature"], float(e["tf"])) for e in r["f"])))
         for r in rows],
        StructType([StructField("text_id", LongType()), StructField("label", DoubleType()),
                    StructField("tf", VectorUDT())]))
    idf = IDF(inputCol="tf", outputCol="w", minDocFreq=0).fit(vectors)
    tfidf = idf.transform(vectors)

    # Weights: tf * ln((m + 1) / (df + 1)) for every record and feature.
    ours = {(r["text_id"], r["feature"]): r["weight"] for r in weighted.collect()}
    theirs = {}
    for r in tfidf.select("text_id", "w").collect():
        for i, v in zip(r["w"].indices, r["w"].values):
            theirs[(r["text_id"], int(i))] = v
    assert ours.keys() >= {k for k, v in theirs.items() if v != 0.0}
    assert all(math.isclose(ours[k], theirs.get(k, 0.0), rel_tol=1e-9, abs_tol=1e-12) for k in ours)

    model = NaiveBayes(featuresCol="w", labelCol="label", smoothing=1.0,
                       modelType="multinomial").fit(tfidf)
    priors = {r["label"]: r["log_prior"] for r in classes.collect()}
    for c, label in enumerate(labels):
        assert math.isclose(priors[label], model.pi[c], rel_tol=1e-9)
    theta = model.theta.toArray()
    for r in features.collect():
        c = labels.index(r["label"])
        assert math.isclose(r["log_theta"], theta[c][r["feature"]], rel_tol=1e-9)
    unseen = {r["label"]: r["log_unseen"] for r in classes.collect()}
    seen = {r["feature"] for r in features.select("feature").distinct().collect()}
    free = next(f for f in range(NUM_FEATURES) if f not in seen)
    for c, label in enumerate(labels):
        assert math.isclose(unseen[label], theta[c][free], rel_tol=1e-9)

    # Predictions on the training rows, scored with the training weights.
    scored = nb.predict(weighted.withColumn("copies", F.lit(1)), classes, features, labels,
                        [], "text_id")
    ours_pred = {r["text_id"]: r["prediction"] for r in scored.collect()}
    out = model.transform(tfidf).select("text_id", "prediction", "rawPrediction").collect()
    for r in out:
        raw = r["rawPrediction"].toArray()
        if abs(raw[0] - raw[1]) > 1e-6:
            assert ours_pred[r["text_id"]] == r["prediction"], r["text_id"]
    assert len(ours_pred) == len(out)

"""Text classification and topic clustering on article titles and descriptions.

Words are hashed into a fixed number of features, so a model's size does not grow with the data.
"""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    concat_ws,
    get,
    lit,
    size,
    sort_array,
    when,
)

from headwire.functions import text
from headwire.functions.times import timestamp_literal
from headwire.operators.ranking import first_per_group
from headwire.workspace import materialize_with_count, materialize_with_metrics

SUBJECTS = ("sports", "business", "entertainment", "health", "science", "technology")
N_FEATURES = 2**16

# Cap the task count: each training task sends a model-sized partial aggregate to a few reducers.
_MAX_TRAINING_TASKS = 2_048


def _prepare_documents(articles: DataFrame) -> DataFrame:
    """Tokenise each URL's earliest row into ``words``, preferring rows that have a ``subject``."""
    subject = when(col("category").isin(*SUBJECTS), col("category"))
    with_subject = articles.where("url != ''").withColumn("subject", subject)
    deduplicated = first_per_group(
        with_subject, ["url"], ["subject IS NULL", "publishedat", "new_id", "category"]
    )
    words = text.words(concat_ws(" ", "title", "description"))
    return deduplicated.select("url", "subject", "publishedat", words.alias("words"))


def _hash_features(documents: DataFrame, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_features)
    return hashing_tf.transform(documents).drop("words")


def suggest_categories(
    articles: DataFrame, since: datetime, n_features: int = N_FEATURES
) -> DataFrame:
    """Train naive Bayes on articles published before ``since`` and predict subjects for the rest.

    With no training data, every prediction defaults to the first subject with uniform probability.
    """
    is_before_cutoff = col("publishedat") < timestamp_literal(since)
    actual = col("subject")
    documents, metrics = materialize_with_metrics(
        _prepare_documents(articles),
        subjects=sort_array(collect_set(when(is_before_cutoff, actual))),
    )
    documents = _hash_features(documents, n_features)
    holdout = documents.where(~is_before_cutoff)
    if metrics["subjects"]:
        subjects = lit(list(metrics["subjects"]))
        training = documents.where(is_before_cutoff & actual.isNotNull()).coalesce(
            _MAX_TRAINING_TASKS
        )
        labelled = training.withColumn("label", array_position(subjects, actual) - 1)
        holdout = NaiveBayes(featuresCol="counts").fit(labelled).transform(holdout)
        predicted = get(subjects, col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))
    else:
        predicted = lit(SUBJECTS[0])
        confidence = lit(1 / len(SUBJECTS))
    predictions = holdout.select("url", actual, predicted, confidence)
    return predictions.toDF("url", "actual", "predicted", "confidence")


def discover_topics(
    articles: DataFrame,
    n_topics: int = 12,
    n_features: int = N_FEATURES,
    n_iterations: int = 10,
) -> DataFrame:
    """Cluster articles in ``SUBJECTS`` into at most ``n_topics`` with spherical k-means on TF-IDF.

    Cluster assignment depends only on the text, so identical texts get the same topic.
    """
    # Cosine distance requires non-zero vectors, so texts without words get an empty-string token.
    # Adding one empty document to the IDF corpus keeps weights above 0 for words in every text.
    subject_docs = _prepare_documents(articles.where(col("category").isin(*SUBJECTS)))
    words = when(size("words") > 0, col("words")).otherwise(lit([""]))
    documents, n_documents = materialize_with_count(
        _hash_features(subject_docs.withColumn("words", words), n_features)
    )
    if n_documents:
        empty_doc = articles.sparkSession.sql(
            "SELECT CAST(array() AS ARRAY<STRING>) AS words"
        )
        idf_corpus = documents.select("counts").union(
            _hash_features(empty_doc, n_features)
        )
        tfidf = (
            IDF(inputCol="counts", outputCol="features")
            .fit(idf_corpus)
            .transform(documents)
        )
        k_means = KMeans(
            k=n_topics, distanceMeasure="cosine", maxIter=n_iterations, seed=0
        )
        clustered = k_means.fit(tfidf.coalesce(_MAX_TRAINING_TASKS)).transform(tfidf)
    else:
        clustered = documents.withColumn("prediction", lit(0))
    topics = clustered.select("url", "subject", col("prediction").cast("bigint"))
    return topics.toDF("url", "category", "topic")

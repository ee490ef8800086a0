"""The category that a searched part number belongs to, learned from searches
that name one.

Part numbers of one kind begin alike, so their strict keys are described by the
character n-grams that they begin with, up to ``LONGEST`` characters. Runs from
the middle of a key, which many kinds share, made predictions worse. A
multinomial naive Bayes model over hashed n-grams is trained on (key, category)
counts. Only its weights reach the driver, ``FEATURES`` for each category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgraph.functions.keys import strict_key

LONGEST, FEATURES = 5, 1 << 15


def key_ngrams(key: Column) -> Column:
    """The beginnings of a key."""
    return F.transform(F.sequence(F.lit(1), F.least(F.length(key), F.lit(LONGEST))), lambda n: F.substring(key, F.lit(1), n))


def keyed_searches(log: DataFrame) -> DataFrame:
    """(search_id, part_key, category): every search once whose part number has
    a letter or digit; a missing category is NULL."""
    searches = log.select("search_id", strict_key("part_number").alias("part_key"), F.nullif("category", F.lit("")).alias("category"))
    return searches.filter("part_key <> ''").dropDuplicates(["search_id"])


def fit_categories(searches: DataFrame) -> PipelineModel | None:
    """The model learned from the searches with a category; None without any."""
    counts = searches.filter("category IS NOT NULL").groupBy("part_key", "category").agg(F.count("*").cast("double").alias("n"))
    if counts.isEmpty():
        return None
    steps = [
        StringIndexer(inputCol="category", outputCol="label"),
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
        NaiveBayes(weightCol="n", smoothing=0.1),
    ]
    return Pipeline(stages=steps).fit(counts.withColumn("ngrams", key_ngrams(F.col("part_key"))))


def predicted_categories(keys: DataFrame, model: PipelineModel) -> DataFrame:
    """(part_key, category) for every given key."""
    indexer, hashing, bayes = model.stages
    features = hashing.transform(keys.select("part_key", key_ngrams(F.col("part_key")).alias("ngrams")))
    named = IndexToString(inputCol="prediction", outputCol="category", labels=indexer.labels)
    return named.transform(bayes.transform(features)).select("part_key", "category")


def fill_search_categories(log: DataFrame) -> DataFrame:
    """(search_id, category) for every search that names a part but no category."""
    searches = keyed_searches(log)
    model = fit_categories(searches)
    if model is None:
        return searches.select("search_id", "category").limit(0)
    missing = searches.filter("category IS NULL").select("search_id", "part_key")
    # Each key is classified once, however often it was searched.
    found = predicted_categories(missing.select("part_key").distinct(), model)
    return missing.join(found.hint("rebalance"), "part_key").select("search_id", "category")

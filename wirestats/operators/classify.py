"""Predict the language family of platform strings of drivers without a rule.

Platform strings that parsed under a driver's rule are labelled with that
rule family.  A Spark ML pipeline turns each string into hashed character
trigrams and word tokens and fits a multinomial naive Bayes model (one
distributed counting pass), which
then labels the distinct strings of drivers that have no rule.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _with_tokens(pairs: DataFrame) -> DataFrame:
    text = F.lower(F.col("p"))
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    words = F.filter(F.split(text, r"[^a-z0-9.]+"), lambda w: w != "")
    return pairs.withColumn("chars", chars).withColumn("words", words)


def family_pipeline() -> Pipeline:
    """Features and classifier; the label index is fitted separately so the
    fitted pipeline can score strings that have no label."""
    return Pipeline(stages=[
        NGram(n=3, inputCol="chars", outputCol="trigrams"),
        HashingTF(inputCol="trigrams", outputCol="tf_chars", numFeatures=1 << 14),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 12),
        VectorAssembler(inputCols=["tf_chars", "tf_words"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


def training_pairs(enriched_pairs: DataFrame, allowlist: DataFrame) -> DataFrame:
    """(d, p, family) of strings that parsed under their driver's rule."""
    rules = allowlist.select(F.col("driver_name").alias("d"), F.col("rule").alias("family"))
    return (enriched_pairs.where((F.col("parse_status") == "parsed") & F.col("p").isNotNull())
            .join(rules, on="d", how="inner").select("d", "p", "family"))


class FamilyModel:
    def __init__(self, labels, pipeline_model):
        self.labels = labels
        self.pipeline_model = pipeline_model


def fit(training: DataFrame) -> FamilyModel:
    indexer = StringIndexer(inputCol="family", outputCol="label").fit(training)
    labelled = indexer.transform(_with_tokens(training))
    return FamilyModel(list(indexer.labels), family_pipeline().fit(labelled))


def predict(model: FamilyModel, pairs: DataFrame) -> DataFrame:
    """(d, p, family, probability) for each (d, p)."""
    scored = model.pipeline_model.transform(_with_tokens(pairs))
    out = IndexToString(inputCol="prediction", outputCol="family", labels=model.labels).transform(scored)
    return out.select("d", "p", "family",
                      F.array_max(vector_to_array(F.col("probability"))).alias("probability"))

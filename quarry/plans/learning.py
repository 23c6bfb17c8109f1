"""Learned jobs: visitor sex from profiles and browsing, and word vectors from the corpus.

Both train with Spark ML on features built by DataFrame aggregations, so training data never
passes through the driver as a whole.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash, unit_uniform
from ..functions.text import letter_words
from ..session import checkpoint_root, output_dir
from ..sources.tables import read_table
from .corpus import articles

log = logging.getLogger(__name__)

_SEXES = ["male", "female"]
#: Features that the names of browsers and agents are hashed to.
NAME_FEATURES = 1024


def visitor_features(visitors: DataFrame, weblog: DataFrame) -> DataFrame:
    """One row per profiled ip: label facts (``sexes``, the distinct exact 'male'/'female'
    values) and features from every other column: browser family and major version, age, and
    the ip's traffic (requests, mean log size, error share, active days, agent family)."""
    family = F.regexp_extract(F.col("browser"), "^([^/]*)", 1)
    major = F.regexp_extract(F.col("browser"), "/([0-9]+)", 1).try_cast("double")
    profiles = (visitors.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.coalesce(F.min(F.when(family != "", family)), F.lit("none")).alias("family"),
        F.coalesce(F.avg(major), F.lit(0.0)).alias("major"),
        F.avg("age").alias("_age"),
        F.count(F.lit(1)).cast("double").alias("profile_rows"),
        F.array_sort(F.collect_set(F.when(F.col("sex").isin(*_SEXES), F.col("sex")))).alias("sexes")))
    agent = F.regexp_extract(F.col("client_app"), "^([^/ ]*)", 1)
    traffic = (weblog.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_hits"),
        F.coalesce(F.avg(F.log1p(F.col("size_").cast("double"))), F.lit(0.0)).alias("log_size"),
        F.coalesce(F.avg((F.col("code") >= 400).cast("double")), F.lit(0.0)).alias("error_share"),
        F.countDistinct("date_").cast("double").alias("days"),
        F.coalesce(F.min(F.when(agent != "", agent)), F.lit("none")).alias("agent")))
    return (profiles.join(traffic, "ip", "left")
            .select("ip", "sexes", "family", "agent", "major", "profile_rows",
                    F.coalesce("_age", F.lit(0.0)).alias("age"),
                    F.col("_age").isNull().cast("double").alias("age_missing"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c)
                      for c in ("log_hits", "log_size", "error_share", "days")])
            .fillna({"agent": "none"}))


def _model_stages() -> Pipeline:
    cats = ["family", "agent"]
    numeric = ["major", "profile_rows", "age", "age_missing", "log_hits", "log_size",
               "error_share", "days"]
    # Hashing needs no list of the values, so junk agents neither reach the driver nor widen the model.
    hashed = FeatureHasher(inputCols=cats, outputCol="names", numFeatures=NAME_FEATURES)
    assemble = VectorAssembler(inputCols=["names", *numeric], outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=30,
                               regParam=0.01, standardization=True)
    return Pipeline(stages=[hashed, assemble, model])


def predict_sex_of(visitors: DataFrame, weblog: DataFrame, holdout: float = 0.2, seed: int = 42
                   ) -> tuple[DataFrame, dict]:
    """Train on ips labelled with exactly one of 'male'/'female' (a seeded ``holdout`` share
    held out), predict the ips whose profiles have neither. Returns the predictions
    (ip, sex, p_male) and a report with the held-out accuracy and majority share."""
    checkpoint_root(visitors.sparkSession)
    # One row per profiled ip, used for training, held-out scoring and prediction: computed once.
    feats = visitor_features(visitors, weblog).checkpoint(eager=True)
    labelled = (feats.where(F.size("sexes") == 1)
                .withColumn("label", (F.col("sexes")[0] == "male").cast("double"))
                .withColumn("_held", unit_uniform(seeded_hash(seed, F.col("ip"))) < holdout))
    train = labelled.where(~F.col("_held"))
    test = labelled.where(F.col("_held"))
    men = train.agg(F.avg("label")).first()[0]
    if men in (None, 0.0, 1.0):
        # Nothing tells the two apart: everyone gets the share of men, or 0.5 if none is known.
        share = 0.5 if men is None else men

        def with_p_male(rows: DataFrame) -> DataFrame:
            return rows.withColumn("p_male", F.lit(share))
    else:
        model = _model_stages().fit(train)

        def with_p_male(rows: DataFrame) -> DataFrame:
            return model.transform(rows).withColumn("p_male", vector_to_array("probability")[1])
    scored = with_p_male(test).select("label", (F.col("p_male") >= 0.5).cast("double")
                                      .alias("prediction"))
    stats = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                       F.avg("label").alias("male_share"), F.count(F.lit(1)).alias("n")).first()
    male = stats["male_share"]
    majority = None if male is None else max(male, 1.0 - male)
    report = {"heldout_accuracy": stats["acc"], "heldout_majority_share": majority,
              "heldout_rows": stats["n"]}
    unlabelled = feats.where(F.size("sexes") == 0)
    predictions = with_p_male(unlabelled).select(
        "ip", F.when(F.col("p_male") >= 0.5, "male").otherwise("female").alias("sex"), "p_male")
    return predictions, report


def predict_visitor_sex(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Predict sex for profiled ips without a usable value; the predictions and the held-out
    accuracy report are written side by side under ``out``."""
    predictions, report = predict_sex_of(read_table(spark, data_dir, "visitors"),
                                         read_table(spark, data_dir, "weblog"))
    out = out or output_dir(spark, "visitor_sex")
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    spark.createDataFrame([(json.dumps(report),)], "value STRING").coalesce(1).write.mode(
        "overwrite").text(f"{out}/report")
    log.info("visitor sex model: %s", report)
    return spark.read.parquet(f"{out}/predictions")


def evaluate_visitor_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how often the model of ``predict_visitor_sex`` is right on visitors kept out of its
    training, beside the share that always guessing their commoner sex would reach."""
    _, report = predict_sex_of(read_table(spark, data_dir, "visitors"),
                               read_table(spark, data_dir, "weblog"))
    return spark.createDataFrame(
        [tuple(report.values())],
        "heldout_accuracy DOUBLE, heldout_majority_share DOUBLE, heldout_rows BIGINT")


def word_vectors_of(arts: DataFrame, size: int = 50, min_count: int = 1, window: int = 5,
                    seed: int = 42, partitions: int | None = None) -> DataFrame:
    """A dense vector per word (ASCII letter runs, lower-cased) from skip-gram Word2Vec over
    whole articles; Spark splits long articles into consecutive chunks, so every word is
    used. Words seen fewer than ``min_count`` times get no vector."""
    spark = arts.sparkSession
    docs = arts.select(letter_words(F.col("text")).alias("words"))
    model = Word2Vec(vectorSize=size, minCount=min_count, windowSize=window, seed=seed,
                     inputCol="words", outputCol="vector",
                     numPartitions=partitions or spark.sparkContext.defaultParallelism,
                     maxSentenceLength=1000).fit(docs)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_vectors_of(articles(spark, data_dir))

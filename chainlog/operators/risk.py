"""A slashing risk score per opened commitment, learned with Spark MLlib.

Each opened commitment is described by what is known when its opening event is
recorded: whether the promised transaction has landed by then, whether the
promised block has passed without it and how long ago, whether the promised
hash is well formed, its bid, decay window, dispatch offset and decay
multiplier, and its committer.  Its label is whether any processed event for
it slashed.  A logistic regression is fitted on the labelled commitments
outside a deterministic held-out fifth (chosen by a hash of the commitment
index), and every opened commitment is scored.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.functions.columns import decay_multiplier, ensure_hex_prefix, wei_to_eth
from chainlog.sources.store import work_dir

NUMERIC = ("landed", "missed", "waited", "well_formed", "log_bid_eth", "window_s", "offset_s", "multiplier", "late_dispatch")

#: Committers share this many weights, so the model's size does not grow with them.
COMMITTER_SLOTS = 1024


def risk_features(opened: DataFrame, opened_at: DataFrame, unopened: DataFrame, processed: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Opened rows with features, the committer, the label and the held-out flag.

    ``opened_at`` gives the time (ms) at which each ``commitmentindex`` and
    ``txnhash`` was opened; nothing that L1 showed later enters a feature.
    """
    l1 = chain_txs.where(F.col("chain") == "l1")
    landings = l1.groupBy("hash").agg(F.min("timestamp").alias("landed_at"))
    # L1 blocks come at a steady pace, also those without a transaction here.
    first, last = F.min("block_number"), F.max("block_number")
    ms = (F.max("timestamp") - F.min("timestamp")) / F.nullif(last - first, F.lit(0))
    pace = l1.agg(F.struct(first.alias("block"), F.min("timestamp").alias("at"), ms.alias("ms"))).scalar()
    opened = opened.join(opened_at, ["commitmentindex", "txnhash"], "left").withColumn("hash", ensure_hex_prefix("txnhash"))
    opened = opened.join(landings, "hash", "left").withColumn("pace", pace)
    passed_at = F.col("pace.at") + (F.col("blocknumber") - F.col("pace.block")) * F.col("pace.ms")
    landed = F.coalesce(F.col("landed_at") <= F.col("opened_at"), F.lit(False))
    since = F.greatest(F.coalesce(F.col("opened_at") - passed_at, F.lit(0)), F.lit(0)) / 1000
    committer = unopened.groupBy("commitmentindex").agg(F.min("committer").alias("committer"))
    outcome = processed.groupBy("commitmentindex").agg(
        F.max(F.col("isslash").cast("int")).cast("double").alias("label")
    )
    start, end, dispatch = F.col("decaystarttimestamp"), F.col("decayendtimestamp"), F.col("dispatchtimestamp")
    return (
        opened.join(committer, "commitmentindex", "left")
        .join(outcome, "commitmentindex", "left")
        .select(
            "commitmentindex",
            "txnhash",
            F.coalesce("committer", F.lit("none")).alias("committer"),
            "label",
            landed.cast("double").alias("landed"),
            (~landed & (since > 0)).cast("double").alias("missed"),
            F.when(landed, 0.0).otherwise(F.log1p(since)).alias("waited"),
            F.coalesce(F.col("txnhash").rlike("^[0-9a-f]{64}$").cast("double"), F.lit(0.0)).alias("well_formed"),
            F.log1p(F.coalesce(wei_to_eth("bid"), F.lit(0.0))).alias("log_bid_eth"),
            F.coalesce((end - start).cast("double") / 1000, F.lit(0.0)).alias("window_s"),
            F.coalesce((dispatch - start).cast("double") / 1000, F.lit(0.0)).alias("offset_s"),
            F.log1p(decay_multiplier(start, end, dispatch)).alias("multiplier"),
            F.coalesce((dispatch >= end).cast("double"), F.lit(0.0)).alias("late_dispatch"),
            (F.abs(F.xxhash64("commitmentindex")) % 5 == 0).alias("held_out"),
        )
    )


def fit_risk_model(features: DataFrame):
    train = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    stages = [
        FeatureHasher(inputCols=["committer"], outputCol="committer_vec", numFeatures=COMMITTER_SLOTS),
        VectorAssembler(inputCols=[*NUMERIC, "committer_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def slash_risk(opened: DataFrame, opened_at: DataFrame, unopened: DataFrame, processed: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Every opened commitment with its slashing risk, label (NULL if unprocessed) and split.

    The fitted model is saved and loaded again before it scores: a model fresh
    from fitting keeps its training session, which tasks cannot carry.
    """
    folder = f"{work_dir(opened.sparkSession)}/slash-risk-{uuid.uuid4().hex[:12]}"
    features = risk_features(opened, opened_at, unopened, processed, chain_txs).checkpoint()
    fit_risk_model(features).save(folder)
    scored = PipelineModel.load(folder).transform(features)
    return scored.select(
        "commitmentindex",
        "txnhash",
        "committer",
        vector_to_array("probability")[1].alias("risk"),
        (F.col("label") == 1.0).alias("is_slash"),
        "held_out",
    )

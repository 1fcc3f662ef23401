"""Tell real collisions from routine close-quarters work, learned from analyst labels.

Each qualifying encounter becomes a feature row (how close, how long, how fast, whether one
vessel fell silent afterwards). Labelled pairs with one unambiguous label train logistic
regressions (Spark ML, distributed) for 'collision' against every other kind. Collisions are rare,
so both classes weigh the same in training. Every qualifying encounter is scored by a model that
has not seen its label: the pairs are dealt into folds, and each fold has a model of the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.labels import unordered_pairs

FEATURES = ("log_min_dist", "close_minutes_f", "sog_min", "sog_diff", "silent")
POSITIVE_LABEL = "collision"


def encounter_features(encounters: DataFrame) -> DataFrame:
    """Feature columns for encounters carrying min_dist_m, close_minutes, mean speeds and
    one_sided_silence."""
    return encounters.select(
        "*",
        F.log1p("min_dist_m").alias("log_min_dist"),
        F.col("close_minutes").cast("double").alias("close_minutes_f"),
        F.least("mean_sog_a", "mean_sog_b").alias("sog_min"),
        F.abs(F.col("mean_sog_a") - F.col("mean_sog_b")).alias("sog_diff"),
        F.col("one_sided_silence").cast("double").alias("silent"),
    ).na.fill(0.0, list(FEATURES))


def training_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows of labelled pairs whose labels agree, with target 1.0 for collisions."""
    agreed = unordered_pairs(labels).groupBy("mmsi_lo", "mmsi_hi").agg(
        F.collect_set("label").alias("_labels")
    ).where(F.size("_labels") == 1).select(
        F.col("mmsi_lo").alias("mmsi_a"), F.col("mmsi_hi").alias("mmsi_b"),
        F.element_at("_labels", 1).alias("label"),
    )
    return features.join(agreed, ["mmsi_a", "mmsi_b"]).withColumn(
        "target", (F.col("label") == POSITIVE_LABEL).cast("double")
    )


def fit_collision_model(train: DataFrame, positives: int, total: int, reg: float = 0.1) -> PipelineModel:
    """Logistic regression on ``total`` rows of which ``positives`` are collisions."""
    weight = F.when(F.col("target") == 1, total / (2 * positives)).otherwise(total / (2 * (total - positives)))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="target", weightCol="_weight", regParam=reg),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("_weight", weight))


def collision_probability(model: PipelineModel) -> Column:
    """The model's probability of a collision, written out over the feature columns.

    The formula is plain arithmetic, so a scoring job carries a few numbers to its tasks instead of the
    fitted model with its training summary, which cannot be sent.
    """
    _, scaler, regression = model.stages
    score = F.lit(float(regression.intercept))
    for name, weight, mean, std in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if std > 0:
            score = score + (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / std))
    return 1 / (1 + F.exp(-score))


def fold_of_pair(folds: int) -> Column:
    return F.pmod(F.xxhash64("mmsi_a", "mmsi_b"), F.lit(folds))


def encounter_classifier(encounters: DataFrame, labels: DataFrame, folds: int = 3) -> DataFrame:
    """Score every encounter: mmsi_a, mmsi_b, the features' source columns, the analyst label
    if any, p_collision and predicted_collision.

    A fold whose other folds hold labels of a single kind, or none, cannot have a model; its
    encounters get the share of collisions among those labels (0 without labels). ``encounters``
    is read several times, so pass a stored table.
    """
    features = encounter_features(encounters).withColumn("_fold", fold_of_pair(folds))
    train = training_rows(features, labels)
    sizes = train.groupBy("_fold").agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("positives")).collect()
    scored = None
    for fold in range(folds):
        total = sum(r.n for r in sizes if r._fold != fold)
        positives = int(sum(r.positives for r in sizes if r._fold != fold))
        rows = features.where(F.col("_fold") == fold)
        if 0 < positives < total:
            model = fit_collision_model(train.where(F.col("_fold") != fold), positives, total)
            rows = rows.withColumn("p_collision", collision_probability(model))
        else:
            rows = rows.withColumn("p_collision", F.lit(positives / max(1, total)))
        scored = rows if scored is None else scored.unionByName(rows)
    known = train.select("mmsi_a", "mmsi_b", "label")
    return scored.join(known, ["mmsi_a", "mmsi_b"], "left").select(
        "mmsi_a", "mmsi_b", "min_dist_m", "close_minutes", "mean_sog_a", "mean_sog_b",
        "one_sided_silence", "label", "p_collision", (F.col("p_collision") >= 0.5).alias("predicted_collision"),
    )

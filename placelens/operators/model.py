"""Training data preparation, boosted-tree models and classifier evaluation (MLlib)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placelens.operators.relational import prefix_sums

SPLITS = (("train", 0.70), ("validation", 0.15), ("test", 0.15))


def stratified_split(df: DataFrame, label: str = "label", key: str = "gmap_id", seed: int = 17) -> DataFrame:
    """Adds ``split``: within each label class, the first round(0.70 n) rows of a seeded hash order
    are train, the next round(0.85 n) - round(0.70 n) validation, the rest test. Deterministic for a
    given input; positions come from range-partitioned prefix sums, not a per-class window."""
    keyed = df.withColumn("_h", F.xxhash64(F.col(key), F.lit(seed)))
    pos = prefix_sums(keyed.select(label, "_h", key), [label, "_h", key], None, "_pos")
    per_class = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    before = per_class.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    p = pos.join(F.broadcast(before), label).withColumn("_in_class", F.col("_pos") - F.col("_before"))
    train_end = F.floor(F.col("_n") * 0.70 + 0.5)
    val_end = F.floor(F.col("_n") * 0.85 + 0.5)
    split = F.when(F.col("_in_class") <= train_end, "train").when(F.col("_in_class") <= val_end, "validation").otherwise("test")
    return df.join(p.select(key, split.alias("split")), key)


def impute_and_scale(df: DataFrame, features: list[str], split_col: str = "split") -> DataFrame:
    """Replace NULLs by the train mean, then standardise with the train mean and sample std
    (0 when the std is 0 or undefined). Statistics come from train rows only: one aggregate row,
    computed once and bound into the expressions as constants."""
    train = df.where(F.col(split_col) == "train")
    stats = train.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_samp(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    scaled = []
    for i, f in enumerate(features):
        mean, std = stats[f"m{i}"], stats[f"s{i}"]
        x = F.coalesce(F.col(f).cast("double"), F.lit(mean).cast("double"))
        scaled.append(F.lit(0.0) if not std else (x - F.lit(mean)) / F.lit(std))
    return df.withColumn("features", F.array(*scaled))


def class_weights(df: DataFrame, label: str = "label", split_col: str = "split") -> DataFrame:
    """weight = train rows / (2 * train rows of the row's class), for 0/1 labels."""
    counts = df.where(F.col(split_col) == "train").agg(
        F.count(F.lit(1)).alias("t"), F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")
    ).first()
    w1 = counts["t"] / (2.0 * counts["p"]) if counts["p"] else None
    w0 = counts["t"] / (2.0 * counts["n"]) if counts["n"] else None
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(w1)).when(F.col(label) == 0, F.lit(w0)).cast("double"))


def _vectors(df: DataFrame, col: str = "features") -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("fv", array_to_vector(F.col(col)))


def train_classifier(prepared: DataFrame, model_path: str, folds: int = 3, seed: int = 7) -> DataFrame:
    """Gradient-boosted trees tuned by k-fold search over train + validation, scored on test."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    data = _vectors(prepared).withColumn("label_d", F.col("label").cast("double"))
    fit_rows = data.where(F.col("split").isin("train", "validation"))
    gbt = GBTClassifier(featuresCol="fv", labelCol="label_d", maxIter=20, seed=seed)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).build()
    cv = CrossValidator(
        estimator=gbt, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=4,
        evaluator=BinaryClassificationEvaluator(labelCol="label_d", rawPredictionCol="rawPrediction"),
    )
    model = cv.fit(fit_rows).bestModel
    model.write().overwrite().save(model_path)
    scored = model.transform(data.where(F.col("split") == "test"))
    prob = vector_to_array("probability")[1]
    return scored.select(
        "gmap_id", "label", prob.alias("probability"), (prob >= 0.5).cast("int").alias("prediction")
    )


def train_regressor(prepared: DataFrame, model_path: str, target: str = "avg_rating", seed: int = 7) -> DataFrame:
    from pyspark.ml.regression import GBTRegressor

    data = _vectors(prepared)
    gbt = GBTRegressor(featuresCol="fv", labelCol=target, maxIter=30, maxDepth=4, seed=seed)
    model = gbt.fit(data.where(F.col("split") == "train"))
    model.write().overwrite().save(model_path)
    scored = model.transform(data.where(F.col("split") == "test"))
    return scored.select("gmap_id", F.col(target).alias("actual"), F.col("prediction").alias("predicted"))


def evaluate_classifier(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1, accuracy and exact ROC-AUC (ties count one half).

    AUC is the Mann-Whitney statistic: positives and negatives are counted per distinct
    probability, and negatives strictly below each probability come from range-partitioned
    prefix sums, so no step needs the scored rows in one task.
    """
    lab, pred = F.col("label"), F.col("prediction")
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if(lab == pred).alias("correct"),
        F.count_if(lab == 1).alias("pos"),
        F.count_if(lab == 0).alias("neg"),
    )
    per_p = scored.groupBy("probability").agg(
        F.count_if(lab == 1).alias("p"), F.count_if(lab == 0).alias("n")
    )
    cum = prefix_sums(per_p, ["probability"], "n", "_neg_le")
    auc_num = cum.agg(F.sum(F.col("p") * (F.col("_neg_le") - F.col("n") + 0.5 * F.col("n"))).alias("u"))
    j = counts.withColumn("u", auc_num.select("u").scalar())
    precision = F.try_divide(F.col("tp"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = F.try_divide(F.col("tp"), (F.col("tp") + F.col("fn")).cast("double"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return j.select(
        "rows",
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        F.try_divide(F.col("correct"), F.col("rows").cast("double")).alias("accuracy"),
        F.try_divide(F.col("u"), (F.col("pos") * F.col("neg")).cast("double")).alias("roc_auc"),
    )

"""The address-validity model: features, domain codes, a reproducible split,
a random forest, metrics, and versioned save and load.

Domain codes are a table (domain, code) built with a distributed sort and
joined to the rows, so vocabularies of any size stay off the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.text import email_length, feature_domain
from listwright.operators.common import broadcast_if_small, distributed_rank, read_if_written

FEATURES = ["email_length", "domain_code"]


def features(df: DataFrame, email_col: str = "email") -> DataFrame:
    """Add email_length (3 for a missing address) and domain ('unknown' when absent)."""
    return df.withColumn("email_length", email_length(email_col)).withColumn(
        "domain", feature_domain(email_col)
    )


def fit_domain_codes(feats: DataFrame) -> DataFrame:
    """(domain, domain_code): 0-based position of each distinct domain in binary order."""
    doms = feats.select("domain").distinct()
    return distributed_rank(doms, ["domain"], "_r").select(
        "domain", (F.col("_r") - 1).cast("int").alias("domain_code")
    )


def encode_domains(feats: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach domain_code; a domain missing from `codes` gets the next free code."""
    n_codes = codes.count()
    joined = feats.join(broadcast_if_small(codes), "domain", "left")
    return joined.withColumn(
        "domain_code", F.coalesce(F.col("domain_code"), F.lit(n_codes)).cast("int")
    )


def split_train_test(df: DataFrame, id_col: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add split = 'test' for exactly ceil(fraction * n) rows, else 'train'.

    Rows are shuffled by a seeded hash of their id, so the same data and seed
    give the same split on any partitioning.
    """
    import math

    n = df.count()
    k = math.ceil(test_fraction * n - 1e-9)
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = distributed_rank(keyed, ["_h", id_col], "_r")
    return ranked.withColumn(
        "split", F.when(F.col("_r") <= k, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_r")


def forest_pipeline(num_trees: int = 100, seed: int = 42, max_depth: int = 30,
                    max_bins: int = 32, max_memory_mb: int = 1024) -> Pipeline:
    """Vector of the two numeric features, then a random forest on `label`."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_d", predictionCol="prediction_d",
        numTrees=num_trees, seed=seed, maxDepth=max_depth, maxBins=max_bins,
        featureSubsetStrategy="sqrt", maxMemoryInMB=max_memory_mb, cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, forest])


def training_layout(train: DataFrame, id_col: str = "label_id",
                    rows_per_partition: int = 500_000) -> DataFrame:
    """Training rows in a layout fixed by the data alone: hash-partitioned on
    the row id into a count of partitions derived from the row count, sorted
    within each. The forest's bootstrap samples per partition in row order, so
    this makes a seeded model the same on any cluster size."""
    import math

    parts = max(8, math.ceil(train.count() / rows_per_partition))
    return train.repartition(parts, id_col).sortWithinPartitions(id_col)


def prepare(feats: DataFrame) -> DataFrame:
    """Model input: the label as a double and the code as a plain number."""
    out = feats.withColumn("domain_code", F.col("domain_code").cast("double"))
    if "label" in feats.columns:
        out = out.withColumn("label_d", F.col("label").cast("double"))
    return out


def predict(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Add an integer prediction column."""
    scored = model.transform(prepare(feats))
    return scored.withColumn("prediction", F.col("prediction_d").cast("int")).drop(
        "features", "rawPrediction", "probability", "prediction_d", "label_d"
    ).withColumn("domain_code", F.col("domain_code").cast("int"))


def verdict(prediction: str = "prediction", positive=1):
    """'Valid' when the prediction equals the positive label, else 'Invalid'."""
    return F.when(F.col(prediction) == F.lit(positive), F.lit("Valid")).otherwise(F.lit("Invalid"))


def classification_report(pairs: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and the
    macro and weighted means. A zero denominator gives 0.

    Only the confusion counts (classes squared rows) are aggregated further.
    """
    conf = pairs.select(F.col(label).cast("string").alias("y"),
                        F.col(prediction).cast("string").alias("p")).groupBy("y", "p").agg(
        F.count(F.lit(1)).alias("n")
    )
    classes = conf.select(F.col("y").alias("c")).union(conf.select(F.col("p").alias("c"))).distinct()
    tp = conf.where(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("n").alias("tp"))
    pred_tot = conf.groupBy(F.col("p").alias("c")).agg(F.sum("n").alias("pp"))
    true_tot = conf.groupBy(F.col("y").alias("c")).agg(F.sum("n").alias("support"))
    per = (classes.join(tp, "c", "left").join(pred_tot, "c", "left").join(true_tot, "c", "left")
           .fillna(0, ["tp", "pp", "support"]))

    def safe_div(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    per = per.withColumn("precision", safe_div(F.col("tp"), F.col("pp"))).withColumn(
        "recall", safe_div(F.col("tp"), F.col("support"))
    ).withColumn(
        "f1_score", safe_div(2 * F.col("precision") * F.col("recall"),
                             F.col("precision") + F.col("recall"))
    )
    per = per.select(F.col("c").alias("class"), "precision", "recall", "f1_score",
                     F.col("support").cast("long").alias("support"), "tp")
    totals = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        safe_div(F.sum(F.col("f1_score") * F.col("support")), F.sum("support")).alias("wf"),
    )
    acc = safe_div(F.col("correct"), F.col("n"))
    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), acc.alias("f1_score"),
                 F.col("n").cast("long").alias("support")),
        _report_row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), F.col("n")),
        _report_row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf"), F.col("n")),
    )).alias("s")).select("s.*")
    return per.drop("tp").unionByName(summary)


def _report_row(name, p, r, f, n):
    return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"),
                    r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                    n.cast("long").alias("support"))


def accuracy(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(accuracy, rows): share of rows whose prediction equals the label."""
    return pairs.agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"),
    )


def save_model(spark: SparkSession, model: PipelineModel, codes: DataFrame, root: str) -> str:
    """Save model and domain codes as a new version under `root`; the newest
    version is what `load_model` returns, so a save replaces the last one."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{root}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    model.write().save(f"{version}/model")
    codes.write.parquet(f"{version}/codes")
    spark.createDataFrame([(stamp, version)], "saved_at STRING, path STRING").write.mode(
        "append"
    ).parquet(f"{root}/registry")
    return version


def load_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """The most recently saved (model, domain codes) under `root`."""
    registry = read_if_written(spark, f"{root}/registry")
    latest = None if registry is None else registry.orderBy(F.desc("saved_at")).first()
    if latest is None:
        raise FileNotFoundError(f"no model has been saved under {root}")
    return PipelineModel.load(f"{latest.path}/model"), spark.read.parquet(f"{latest.path}/codes")



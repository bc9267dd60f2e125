"""Model jobs: features, split, training, metrics, saving and prediction of
the address-validity classifier."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.functions.headers import resolve_column
from listwright.operators import ml as ML
from listwright.operators.common import cut_lineage, write_out
from listwright.plans.sql_common import WS
from listwright.session import new_run_dir, shared_dir
from listwright.sources.files import address_lines
from listwright.sources.tables import Tables


def model_root(spark: SparkSession, tables_dir: str) -> str:
    """Where models trained on the tables under `tables_dir` are saved."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/listwright/models/validity-{tag}"


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir).training_labels
    email = resolve_column(t.columns, "email")
    if "label" not in t.columns:
        raise ValueError(f"label column 'label' not in {t.columns}")
    return t.where(F.col("label").isNotNull()).withColumnRenamed(email, "email")


def _encoded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    feats = ML.features(_labelled(spark, tables_dir))
    codes = ML.fit_domain_codes(feats)
    return ML.encode_domains(feats, codes), codes


def ml_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled address: length, domain, domain code and label."""
    enc, _ = _encoded(spark, tables_dir)
    return enc.select("label_id", "email_length", "domain", "domain_code", "label")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment of the labelled rows."""
    return ML.split_train_test(_labelled(spark, tables_dir).select("label_id"), "label_id")


def _train(spark: SparkSession, tables_dir: str):
    enc, codes = _encoded(spark, tables_dir)
    split = ML.split_train_test(enc, "label_id")
    split = ML.prepare(split)
    split = cut_lineage(split)
    model = ML.forest_pipeline().fit(ML.training_layout(split.where(F.col("split") == "train")))
    test = ML.predict(model, split.where(F.col("split") == "test"))
    version = ML.save_model(spark, model, codes, model_root(spark, tables_dir))
    return model, test, version


def train_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the forest on the training split, save it, and return the test
    rows with their predictions."""
    _, test, _ = _train(spark, tables_dir)
    return test.select("label_id", "label", "prediction")


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train end to end, save model and domain codes, and report the test
    metrics per class with accuracy and the macro and weighted means."""
    _, test, _ = _train(spark, tables_dir)
    return ML.classification_report(test, "label", "prediction")


def predict_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid or Invalid for every non-blank pasted line, by the saved model.

    When none has been saved, FileNotFoundError names the folder searched.
    """
    model, codes = ML.load_model(spark, model_root(spark, tables_dir))
    lines = address_lines(Tables(spark, tables_dir).pasted_lines, "line", "email")
    feats = ML.encode_domains(ML.features(lines), codes)
    scored = ML.predict(model, feats)
    return scored.select("line_id", "batch_id", "email", "prediction",
                         ML.verdict().alias("verdict"))


def score_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid or Invalid for every distinct raw address of the contact list, by
    the saved model; the verdict table is written and returned.

    The model sees only length and domain code, so each distinct pair of them
    is scored once.
    """
    model, codes = ML.load_model(spark, model_root(spark, tables_dir))
    addrs = Tables(spark, tables_dir).contact_rows.select("email").where(
        F.col("email").isNotNull()
    ).distinct()
    feats = ML.encode_domains(ML.features(addrs), codes)
    scored = write_out(ML.predict(model, feats.select(*ML.FEATURES).distinct()), "scored-features")
    verdicts = feats.join(scored, ML.FEATURES).select(
        "email", "email_length", "domain", "prediction", ML.verdict().alias("verdict")
    )
    out = new_run_dir(spark, "score_contact_list")
    verdicts.write.parquet(f"{out}/verdicts")
    return spark.read.parquet(f"{out}/verdicts")


def scan_address_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pasted lines stripped of white space, blank lines dropped."""
    lines = Tables(spark, tables_dir).pasted_lines
    return address_lines(lines, "line", "email").select("line_id", "batch_id", "line_no", "email")


# Reference SQL (DuckDB) for the exact jobs above, used by the tests.

ML_FEATURES_SQL = """
WITH f AS (
  SELECT label_id, coalesce(length(email), 3)::INT AS email_length,
         coalesce(string_split(email, '@')[2], 'unknown') AS domain, label
  FROM training_labels WHERE label IS NOT NULL
),
codes AS (SELECT domain, (row_number() OVER (ORDER BY domain) - 1)::INT AS domain_code
          FROM (SELECT DISTINCT domain FROM f))
SELECT label_id, email_length, domain, domain_code, label FROM f JOIN codes USING (domain)
"""

SCAN_ADDRESS_LINES_SQL = f"""
SELECT line_id, batch_id, line_no, trim(line, {WS}) AS email
FROM pasted_lines WHERE trim(line, {WS}) <> ''
"""

"""Lead scoring: predict which contacts are potential customers, using the standing assigned by reps as the label."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.arrays import bind_value
from lakeloom.functions.custom_fields import choice_flags, chosen_keys, find_content
from lakeloom.functions.text import blank_to_null, normalize_codes
from lakeloom.functions.times import time_literal
from lakeloom.jobs.crm.entities import CONTACT_FIELDS, STANDING_FLAGS, field_code
from lakeloom.jobs.crm.flatten import standing
from lakeloom.jobs.datasets import read_latest_records
from lakeloom.session import materialize, new_scratch_path

# Job title, department and care type. Standing is the label, so it is never used as a feature.
FEATURE_FIELDS = (24939, 24940, 24941)
FEATURE_COLUMNS = ("lead_status", "gender")
DEFAULT_SCORE = 0.5


def _feature_tokens() -> Column:
    """Return a contact's categorical features as tokens such as ``lead_status=won``."""

    def tokenize_field(code: Column) -> Column:
        keys = bind_value(
            find_content(F.col(CONTACT_FIELDS.path), code, CONTACT_FIELDS),
            lambda content: chosen_keys(content),
        )
        return F.transform(
            keys, lambda key: F.concat(code, F.lit("="), normalize_codes(key))
        )

    field_tokens = F.transform(
        F.lit([field_code(field_id) for field_id in FEATURE_FIELDS]), tokenize_field
    )
    column_tokens = F.array(
        *(F.concat(F.lit(f"{name}="), name) for name in FEATURE_COLUMNS)
    )
    return F.array_compact(
        F.concat(column_tokens, F.flatten(F.array_compact(field_tokens)))
    )


def score_potential_contacts(
    spark: SparkSession, data_dir: str, added_before: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Train on labeled contacts added before the cutoff, and score all other contacts from 0 to 1."""
    standing_col = F.col("standing")
    label = F.when(
        blank_to_null(standing_col).isNotNull(),
        choice_flags(standing_col, STANDING_FLAGS)["is_potential"] == "Y",
    )
    is_training = F.isnotnull("is_potential") & (
        F.col("add_time") < time_literal(added_before)
    )
    input_columns = (
        "add_time",
        standing().alias("standing"),
        _feature_tokens().alias("traits"),
    )
    labeled_df = read_latest_records(
        spark, data_dir, "crm_contacts", *input_columns
    ).withColumn("is_potential", label)
    contacts_df = materialize(
        labeled_df.withColumn("trains", is_training.eqNullSafe(True))
    )
    encoded_df = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=1 << 12, binary=True
    ).transform(contacts_df)
    training_df = encoded_df.filter("trains").withColumn(
        "label", F.col("is_potential").cast("double")
    )
    inference_df = encoded_df.filter("NOT trains")
    if training_df.select("label").distinct().count() < 2:
        scored_df = inference_df.withColumn("score", F.lit(DEFAULT_SCORE))
    else:
        # Save and reload the model: a freshly fitted one references its session, which cannot be serialized
        # to tasks once it has observed any write.
        model_path = new_scratch_path(spark, "model")
        LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4).fit(training_df).save(
            model_path
        )
        model = LogisticRegressionModel.load(model_path)
        scored_df = model.transform(inference_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored_df.select("external_user_id", "is_potential", "score")

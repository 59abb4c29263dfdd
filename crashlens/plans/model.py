"""Fatality risk: the chance that a unit records a death, learned from unit and person fields.

A unit is a (CRASH_ID, UNIT_NBR) key. Its label is 1 when any of its distinct rows records a
death. Features are the unit's vehicle fields and its primary person's fields; counts of
casualties, the person's injury severity and the keys are never used, as they give the
answer away. One row per unit is built with grouped aggregation (no unit is ever gathered
whole), and the model is a Spark ML pipeline trained where the data lives.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.schema import UNIT_KEY
from crashlens.sources.tables import CrashTables

KEY = list(UNIT_KEY)

# Vehicle fields used as categories.
UNIT_CATEGORIES = ("UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID",
                   "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID",
                   "VEH_TRVL_DIR_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
                   "CONTRIB_FACTR_P1_ID")
# Person fields used as categories (compared upper-cased and trimmed).
PERSON_CATEGORIES = ("PRSN_TYPE_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID",
                     "PRSN_REST_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID",
                     "DRVR_LIC_CLS_ID")


def _norm(c: str):
    return F.upper(F.trim(F.col(c)))


def unit_features(units_distinct: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per unit key: label, vehicle categories, and the first person's fields."""
    labelled = units_distinct.where(F.col("DEATH_CNT").isNotNull())
    vehicles = labelled.groupBy(*KEY).agg(
        F.max(F.when(F.col("DEATH_CNT") >= 1, 1).otherwise(0)).cast("double").alias("label"),
        F.max("VEH_MOD_YEAR").alias("model_year"),
        *[F.max(_norm(c)).alias(c) for c in UNIT_CATEGORIES])
    # The lowest person number; rows that share it are ordered by their values.
    first_person = F.min(F.struct("PRSN_NBR", *[_norm(c).alias(c) for c in PERSON_CATEGORIES],
                                  F.col("PRSN_AGE").alias("age")))
    people = persons.groupBy(*KEY).agg(first_person.alias("_p"))
    joined = vehicles.join(people, KEY, "left")
    return joined.select(
        *KEY, "label", *UNIT_CATEGORIES, *[F.col(f"_p.{c}").alias(c) for c in PERSON_CATEGORIES],
        F.coalesce(F.col("_p.age").cast("double"), F.lit(-1.0)).alias("age"),
        F.coalesce(F.col("model_year").cast("double"), F.lit(-1.0)).alias("model_year"))


def risk_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    """Index and one-hot encode categories, then fit a regularised logistic regression."""
    cats = list(UNIT_CATEGORIES) + list(PERSON_CATEGORIES)
    indexed = [f"{c}_idx" for c in cats]
    encoded = [f"{c}_vec" for c in cats]
    stages = [
        StringIndexer(inputCols=cats, outputCols=indexed, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + ["age", "model_year"],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg, elasticNetParam=0.0, standardization=True),
    ]
    return Pipeline(stages=stages)


def is_held_out(crash_id: str = "CRASH_ID"):
    """Test split: units of crashes whose id is divisible by 5."""
    return (F.col(crash_id) % 5) == 0


def fatality_risk_model(units_distinct: DataFrame, persons: DataFrame) -> DataFrame:
    """Train on the training units and score held-out units with a death probability."""
    features = unit_features(units_distinct, persons)
    train = features.where(~is_held_out()).persist(StorageLevel.MEMORY_AND_DISK)
    test = features.where(is_held_out())
    try:
        model = risk_pipeline().fit(train)
    finally:
        train.unpersist()
    scored = model.transform(test)
    return scored.select(*KEY, vector_to_array("probability")[1].alias("probability"))


def run_fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = CrashTables.from_folder(spark, data_dir)
    return fatality_risk_model(t.units_distinct, t.primaryperson)

"""How many defects to expect from a machine reading, learnt from older ones."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.plans.silver import silver_fct_readings
from tierwell.session import checkpoint_root

log = logging.getLogger(__name__)

NEWER_FROM = "2025-07-01"
NUMBERS = ("units", "temperature", "vibration", "power_kw", "pressure", "humidity", "downtime_min")
KINDS = ("machine_type", "status")


def expected_defects(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Add ``expected`` to the ``newer`` readings, from a linear model of the ``older`` ones.

    Each type of machine has its own effect of units and sensors. A missing number counts as
    the mean of the older readings, a machine type or status not seen before as a kind of its own.
    Estimates aren't negative; without older readings they are NULL.
    """
    means = older.agg(F.count("*").alias("n"), *(F.avg(c).alias(c) for c in NUMBERS)).first()
    if not means["n"]:
        return newer.withColumn("expected", F.lit(None).cast("double"))

    def described(df: DataFrame) -> DataFrame:
        return df.select("*", *(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(means[c] or 0.0)).alias(f"__{c}") for c in NUMBERS),
                         *(F.coalesce(F.lower(c), F.lit("")).alias(f"__{c}") for c in KINDS))

    kinds = [f"__{c}" for c in KINDS]
    stages = [StringIndexer(inputCols=kinds, outputCols=[f"{k}_i" for k in kinds], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{k}_i" for k in kinds], outputCols=[f"{k}_v" for k in kinds], dropLast=False),
              VectorAssembler(inputCols=[f"__{c}" for c in NUMBERS], outputCol="__numbers"),
              Interaction(inputCols=["__machine_type_v", "__numbers"], outputCol="__by_type"),
              VectorAssembler(inputCols=["__by_type", "__numbers", *(f"{k}_v" for k in kinds)], outputCol="features"),
              LinearRegression(labelCol="defects", regParam=0.01, solver="normal")]
    model = Pipeline(stages=stages).fit(described(older))
    # Sums over rows in another order differ in their last digits, which rounding takes away.
    expected = F.greatest(F.round("prediction", 6), F.lit(0.0))
    return model.transform(described(newer)).select(*newer.columns, expected.alias("expected"))


def squared_errors(found: DataFrame, mean: float) -> DataFrame:
    """The summed squared error of the estimates, and of the plain mean in their place."""
    return found.agg(F.sum((F.col("defects") - F.col("expected")) ** 2).alias("model"),
                     F.sum((F.col("defects") - F.lit(mean)) ** 2).alias("mean"))


def reading_defects_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Defects found in newer readings beside those to expect from older ones."""
    readings = silver_fct_readings(spark, folder).where("defects IS NOT NULL")
    is_newer = F.col("ts") >= F.lit(NEWER_FROM).cast("timestamp_ntz")
    older = readings.where(~is_newer)
    checkpoint_root(spark)
    found = (expected_defects(older, readings.where(is_newer))
             .select("reading_id", "machine_id", "ts", "defects", "expected").checkpoint())
    errors = squared_errors(found, older.agg(F.avg("defects")).first()[0] or 0.0).first()
    log.info("squared error of expected defects: %s, of their mean: %s", errors["model"], errors["mean"])
    return found

from pyspark.sql import functions as F

from tierwell.plans import defects
from tierwell.plans.silver import silver_fct_readings


def test_newer_readings_are_estimated_better_than_by_the_mean(spark, sf001):
    found = defects.reading_defects_expected(spark, sf001)
    older = silver_fct_readings(spark, sf001).where("defects IS NOT NULL AND ts < '2025-07-01'")
    errors = defects.squared_errors(found, older.agg(F.avg("defects")).first()[0]).first()
    assert errors["model"] <= 0.75 * errors["mean"]
    newer = silver_fct_readings(spark, sf001).where("defects IS NOT NULL AND ts >= '2025-07-01'")
    assert found.count() == newer.count() and found.where("expected IS NULL OR expected < 0").isEmpty()


def test_unknown_machines_and_missing_sensors(spark, sf001):
    readings = silver_fct_readings(spark, sf001).where("defects IS NOT NULL").limit(300)
    odd = readings.limit(5).withColumn("machine_type", F.lit("Never seen")).withColumn("temperature", F.lit(None).cast("double"))
    assert defects.expected_defects(readings, odd).where("expected >= 0").count() == 5
    assert defects.expected_defects(readings.limit(0), odd).where("expected IS NULL").count() == 5

"""Customer accounts that belong together because they share phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwell.session import checkpoint_root
from tierwell.sources.tables import read_table

PHONE_DIGITS = 10


def linked(pairs: DataFrame, member: str, group: str) -> DataFrame:
    """The least member that each ``member`` is linked to through common groups, as ``least``.

    Every round hands the least label of a group to its members and then replaces a
    label by the label of that member, which halves long chains. Labels are least
    values, combined before they are shuffled, so that a group with very many members isn't
    gathered. Each round is checkpointed and starts from there.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.select(member, group).dropna().distinct().checkpoint()
    labels = pairs.select(member).distinct().withColumn("least", F.col(member)).checkpoint()
    while True:
        groups = pairs.join(labels, member).groupBy(group).agg(F.min("least").alias("least"))
        spread = pairs.join(groups, group).groupBy(member).agg(F.min("least").alias("__next")).checkpoint()
        onward = spread.select(F.col(member).alias("__next"), F.col("__next").alias("least"))
        following = spread.join(onward, "__next").select(member, "least").checkpoint()
        changed = following.join(labels.withColumnRenamed("least", "__old"), member).where("least != __old").isEmpty()
        labels = following
        if changed:
            return labels


def customer_accounts(sales: DataFrame) -> DataFrame:
    """Each customer with the account it belongs to, the account's size and its own phone numbers.

    A phone number is the last ten digits of what was written; shorter ones don't count.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    number = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    seen = sales.where("customer_id IS NOT NULL").select("customer_id", number.alias("number")).distinct()
    own = seen.groupBy("customer_id").agg(F.count("number").alias("phone_numbers"))
    accounts = (own.join(linked(seen, "customer_id", "number"), "customer_id", "left")
                .select("customer_id", F.coalesce("least", "customer_id").alias("account_id"), "phone_numbers").checkpoint())
    sizes = accounts.groupBy("account_id").agg(F.count("*").alias("account_size")).checkpoint()
    return accounts.join(sizes, "account_id").select("customer_id", "account_id", "account_size", "phone_numbers")


def customer_accounts_linked(spark: SparkSession, folder: str) -> DataFrame:
    return customer_accounts(read_table(spark, folder, "raw_sales", ["customer_id", "phone_number"]))

"""Audit metrics for the effect of each text cleaning rule on comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.text import CLEANING_RULES, may_need_cleaning


def audit_rules(comments: DataFrame) -> DataFrame:
    """Count changed comments, emptied comments and removed characters per platform and rule (numbered from 1).

    Each rule runs once per comment that may need cleaning. Metrics are aggregated before being exploded into
    one row per rule.
    """
    body = F.col("body")
    stages = comments.select(
        "platform_id",
        F.when(may_need_cleaning(body), body).otherwise("").alias("text_0"),
    )
    rule_metrics = []
    for rule_no, rule in enumerate(CLEANING_RULES, start=1):
        before = F.col(f"text_{rule_no - 1}")
        after = F.col(f"text_{rule_no}")
        stages = stages.withColumn(f"text_{rule_no}", rule.apply(before))
        is_changed = before != after
        rule_metrics.append(
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.count_if(is_changed).alias("changed_records"),
                F.sum(
                    F.when(is_changed, F.length(before) - F.length(after)).otherwise(0)
                ).alias("removed_chars"),
                F.count_if(is_changed & (after == "")).alias("emptied_records"),
            )
        )
    per_platform = stages.groupBy("platform_id").agg(
        F.array(*rule_metrics).alias("effects")
    )
    return per_platform.select("platform_id", F.inline("effects"))

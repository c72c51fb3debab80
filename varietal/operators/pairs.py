"""Find members that share a group, either by listing the pairs or by checking that one exists.

Both operators read their input more than once; materialize it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, stack, when

from varietal.operators.joins import prepare_skew_join_lookup
from varietal.operators.salting import with_salt_block, with_group_aggregates
from varietal.sources.folders import materialize


def filter_with_partner(
    members: DataFrame, group_cols: Sequence[str], member_col: str, is_eligible: Column
) -> DataFrame:
    """Keep rows whose group contains another eligible member. Input rows must be distinct.

    This is linear in the row count. Prefer it to ``partner_pairs`` unless the pairs are needed.
    """
    flagged_df = members.withColumn("_eligible", when(is_eligible, 1).otherwise(0))
    counted_df = with_group_aggregates(
        flagged_df, group_cols, {"_all": F.sum("_eligible")}, [member_col]
    )
    return counted_df.filter(col("_all") > col("_eligible")).select(*members.columns)


def partner_pairs(
    members: DataFrame,
    kind_col: str,
    group_cols: Sequence[str],
    member_col: str,
    block_size: int = 500,
) -> DataFrame:
    """Return ``(kind, member, partner)`` for distinct members that share a group of that kind.

    Input rows must be distinct. Each pair appears once in each direction. The output is inherently
    quadratic in the group size, so large groups are salted into blocks and each pair of blocks
    gets its own join key, which spreads the work evenly across tasks.
    """
    member_key = [kind_col, member_col]
    group_key = [kind_col, *group_cols]
    multi_group_flags = members.groupBy(*member_key).agg(
        (count("*") > 1).alias("in_several")
    )
    salted_df = with_salt_block(members, group_key, [member_col], block_size).join(
        prepare_skew_join_lookup(multi_group_flags), member_key
    )
    materialized_df = materialize(
        salted_df.withColumnRenamed(member_col, "member"), "partners"
    )
    # A pair can repeat only if both members are in several groups; other pairs skip the shuffle.
    unique_pairs = _blocked_self_join(materialized_df, group_key).filter(
        ~col("may_repeat")
    )
    multi_group_pairs = _blocked_self_join(
        materialized_df.filter("in_several"), group_key
    )
    pair_cols = [kind_col, "member", "partner"]
    unordered_pairs = unique_pairs.select(*pair_cols).union(
        multi_group_pairs.select(*pair_cols).distinct()
    )
    both_directions = stack(lit(2), "member", "partner", "partner", "member")
    return unordered_pairs.select(
        kind_col, both_directions.alias(member_col, "partner")
    )


def _blocked_self_join(salted_df: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Self-join each group by pairs of blocks, keeping rows where ``member < partner``."""
    members = salted_df.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    )
    partners = members.selectExpr(
        *group_key,
        "other AS block",
        "block AS other",
        "member AS partner",
        "in_several AS also_several"
    )
    # Fix the partition count: Spark would size the join by its small input, not its large output.
    num_partitions = int(
        salted_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = [*group_key, "block", "other"]
    return (
        members.repartition(num_partitions, *join_keys)
        .join(partners.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter(col("member") < col("partner"))
        .withColumn("may_repeat", col("in_several") & col("also_several"))
    )

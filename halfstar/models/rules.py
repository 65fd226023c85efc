"""Association rule mining (Agrawal and Srikant, 1994) over the movies that each user likes."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, col, explode, size

from halfstar.functions.stars import LIKE_THRESHOLD
from halfstar.operators.features import links, filter_finite_ratings
from halfstar.operators.itemsets import mine_frequent_itemsets
from halfstar.operators.joins import lookup
from halfstar.workspace import materialize


@dataclass(frozen=True)
class RuleThresholds:
    """The minimum support count (``users``), ``confidence`` and ``lift`` for a rule."""

    users: int = 20
    confidence: Fraction = Fraction(1, 5)
    lift: Fraction = Fraction(3, 2)


def _ratio_at_least(dividend: Column, divisor: Column, threshold: Fraction) -> Column:
    return dividend * threshold.denominator >= divisor * threshold.numerator


def mine_association_rules(
    ratings: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
    max_premise_size: int = 2,
) -> DataFrame:
    """Return all ``premise`` -> ``then_movie`` rules that meet ``thresholds``.

    A premise (antecedent) has up to ``max_premise_size`` movies. A user likes a movie if any of
    their ratings of it reaches ``LIKE_THRESHOLD``. ``n_premise`` users like the whole premise, and
    ``n_users`` of them also like ``then_movie`` (the consequent).

    ``confidence`` is ``n_users / n_premise``, and ``lift`` is the confidence divided by the
    consequent's support among users with at least one like. Both are compared as exact fractions.
    Redundant rules are not pruned, even if a shorter premise gives a stronger rule.
    """
    likes = materialize(
        links(
            filter_finite_ratings(ratings).filter(col("rating") >= LIKE_THRESHOLD)
        ).dropna()
    )
    total_users = likes.select("user_id").distinct().count()
    itemsets = mine_frequent_itemsets(likes, thresholds.users, max_premise_size + 1)
    itemset_size = size("movies")
    rules = (
        itemsets.filter(itemset_size > 1)
        .withColumn("then_movie", explode("movies"))
        .withColumn("premise", array_remove("movies", col("then_movie")))
    )
    premises = itemsets.filter(itemset_size <= max_premise_size).toDF(
        "premise", "n_premise"
    )
    consequents = itemsets.filter(itemset_size == 1).selectExpr(
        "movies[0] AS then_movie", "n_users AS n_then"
    )
    rules_with_counts = lookup(
        lookup(rules, premises, ["premise"]), consequents, ["then_movie"], like=rules
    )

    joint_count, premise_count, consequent_count = (
        col(name).cast("decimal(38, 0)") for name in ("n_users", "n_premise", "n_then")
    )
    confidence = col("n_users") / col("n_premise")
    return (
        rules_with_counts.filter(
            _ratio_at_least(joint_count, premise_count, thresholds.confidence)
        )
        .filter(
            _ratio_at_least(
                joint_count * total_users,
                premise_count * consequent_count,
                thresholds.lift,
            )
        )
        .withColumns(
            {"confidence": confidence, "lift": confidence * total_users / col("n_then")}
        )
        .select("premise", "then_movie", "n_premise", "n_users", "confidence", "lift")
    )

"""Compute Markov chain hitting probabilities by repeatedly squaring the transition matrix.

Each iteration self-joins the transitions, doubling the number of steps covered. A loop taken with
probability 0.99 therefore converges in about a dozen iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, least, lit, when

from hireloom.operators.joins import lookup_join
from hireloom.sources.literals import create_inline_table
from hireloom.sources.scratch import materialize, temporary_folder

# Convergence threshold on each probability's relative increase, which also bounds its error.
TOLERANCE = 1e-12
# Probabilities this small are lost to rounding against the state's other transitions.
NEGLIGIBLE_PROBABILITY = 1e-20
# Defer a transition while its next state's out-degree exceeds its source's by this factor. Otherwise
# each misspelled status would gain a transition to every other via the common status it leads to.
WIDENING = 32


def hitting_probabilities(moves: DataFrame, target: str) -> DataFrame:
    """Return the `probability` of eventually reaching `target` for each `state` that can reach it.

    `moves` has one row per `state` and `next_state`, with the transition probability in `share`.
    A state with no outgoing transitions is terminal.
    """
    spark = moves.sparkSession
    hits_target = col("next_state") == target
    has_increased = hits_target & (col("gained") > TOLERANCE * col("share"))
    with temporary_folder(spark, "markov") as temp_dir:
        moves = moves.filter(col("state") != target).select(
            "state", "next_state", "share"
        )
        moves, widening = materialize(moves, "moves", temp_dir), WIDENING
        while True:
            moves = materialize(_square(moves, target, widening), "moves", temp_dir)
            num_increased, num_deferred = moves.agg(
                count_if(has_increased), count_if("waited")
            ).first()
            if not num_increased and not num_deferred:
                break
            if not num_increased:
                widening *= WIDENING
        result = materialize(
            moves.filter(hits_target).select("state", "share"), "chances"
        )
    return create_inline_table(
        spark, [(target, 1.0)], "state string, probability double"
    ).union(result)


def _square(moves: DataFrame, target: str, widening: int) -> DataFrame:
    """Square the transition matrix, tracking added probability (`gained`) and deferrals (`waited`)."""
    moves = moves.select("state", "next_state", "share")
    hits_target = col("next_state") == target
    out_degrees = moves.groupBy("state").agg(count("*").alias("fan"))
    with_degrees = lookup_join(moves, out_degrees, "state")
    with_degrees = lookup_join(
        with_degrees, out_degrees.toDF("next_state", "next_fan"), "next_state"
    )
    skip_expansion = hits_target | (col("next_fan") > widening * col("fan"))

    next_hops = moves.toDF("next_state", "end", "onward_share")
    expanded = lookup_join(
        with_degrees.filter(~skip_expansion), next_hops, "next_state", "inner"
    ).select("state", "end", col("share") * col("onward_share"), lit(True))
    return (
        with_degrees.filter(skip_expansion)
        .select(*moves.columns, lit(False).alias("stepped"))
        .union(expanded)
        .groupBy("state", "next_state")
        .agg(
            least(F.sum("share"), lit(1.0)).alias("share"),
            F.sum(when(col("stepped"), col("share"))).alias("gained"),
            bool_or(~col("stepped") & ~hits_target).alias("waited"),
        )
        .filter(hits_target | (col("share") > NEGLIGIBLE_PROBABILITY))
    )

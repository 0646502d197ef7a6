"""Roll up totals over a hierarchy of any depth, which may contain cycles."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallymart.functions.numbers import null_to_zero
from tallymart.operators.lookups import lookup_join
from tallymart.sources.scratch import materialize, release

_RESULT_COLUMNS = ("node", "value", "size", "total")


def roll_up(nodes: DataFrame) -> DataFrame:
    """Compute the count and sum over each node and all its descendants.

    ``nodes`` has a unique ``node``, its ``parent`` and a non-null ``value``; the result has
    ``node``, ``value``, ``size`` and ``total``. A node with a null or unknown parent is a root.
    Every node in a cycle gets the aggregates of the whole cycle and all its descendants.

    Uses pointer jumping. After iteration *k*, ``jump`` is the ancestor 2^k levels up, and
    ``size`` and ``total`` cover the nodes fewer than 2^k levels below. This takes about
    log2(depth) iterations over one row per node and never builds the transitive closure.
    """
    state = materialize(
        nodes.select(
            "node",
            "value",
            F.col("parent").alias("jump"),
            F.col("node").alias("lowest"),
            F.lit(1).cast("bigint").alias("size"),
            F.col("value").alias("total"),
        )
    )
    previous_reached_count = None
    while True:
        observation, previous_state = Observation(), state
        state = materialize(
            _pointer_jumping_step(state).observe(
                observation,
                F.count("jump").alias("climbing"),
                F.count_if("is_reached").alias("reached"),
                F.count_if("is_lowered").alias("lowered"),
            )
        )
        release(previous_state)
        metrics = observation.get
        if not metrics["climbing"]:
            return state.select(*_RESULT_COLUMNS)
        # Once the number of reached nodes stops shrinking, all remaining pointers target cycles.
        if metrics["reached"] == previous_reached_count and not metrics["lowered"]:
            return _correct_cycle_totals(state)
        previous_reached_count = metrics["reached"]


def _pointer_jumping_step(state: DataFrame) -> DataFrame:
    """Add each node's aggregates to its ancestor and advance ``jump`` to that ancestor's pointer.

    ``lowest`` is the minimum node id on the path so far, which converges to the cycle's id.
    """
    ancestors = state.select(
        F.col("node").alias("jump"),
        F.col("jump").alias("next_jump"),
        F.col("lowest").alias("lowest_above"),
    )
    descendant_totals = state.groupBy(F.col("jump").alias("node")).agg(
        F.sum("size").alias("size_below"), F.sum("total").alias("total_below")
    )
    joined = lookup_join(state, ancestors, "jump").join(
        descendant_totals, "node", "left"
    )
    return joined.select(
        "node",
        "value",
        F.col("next_jump").alias("jump"),
        F.least("lowest", "lowest_above").alias("lowest"),
        (F.col("size") + null_to_zero("size_below")).alias("size"),
        (F.col("total") + null_to_zero("total_below")).alias("total"),
        F.col("lowest_above").alias("cycle"),
        F.col("size_below").isNotNull().alias("is_reached"),
        (F.col("lowest_above") < F.col("lowest")).alias("is_lowered"),
    )


def _correct_cycle_totals(state: DataFrame) -> DataFrame:
    """Recompute the aggregates of cycle nodes, which repeated traversal has overcounted."""
    cycle_totals = (
        state.where(F.col("cycle").isNotNull())
        .groupBy("cycle")
        .agg(F.count("*").alias("size"), F.sum("value").alias("total"))
    )
    cycle_nodes = state.where("is_reached").drop("size", "total")
    corrected = lookup_join(cycle_nodes, cycle_totals, "cycle")
    return corrected.select(*_RESULT_COLUMNS).union(
        state.where(~F.col("is_reached")).select(*_RESULT_COLUMNS)
    )

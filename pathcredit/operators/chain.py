"""The first-order Markov chain over channels: its transition matrix and derived views."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from pathcredit.functions.states import NON_CONVERSION, RESERVED_STATES
from pathcredit.operators.tally import TRANSITION

# Chain size depends on the number of channels, not on the size of the log. This limit
# corresponds to 2,000 fully connected channels.
MAX_CHAIN_EDGES = 4_000_000
CHAIN_EDGES_SETTING = "spark.pathcredit.maxChainEdges"
ROW_SUM_TOLERANCE = 1e-9


def max_chain_edges(spark: SparkSession) -> int:
    """Return the maximum number of edges per chain that a single task may hold."""
    return int(spark.conf.get(CHAIN_EDGES_SETTING, str(MAX_CHAIN_EDGES)))


def transition_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extract state transition counts, including self-transitions, from aggregated counts."""
    transitions = counts.where(f"measure = '{TRANSITION}'").select(
        *by, "origin", "target", "total"
    )
    return transitions.toDF(*by, "start_state", "end_state", "total_transitions")


def state_outflow(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each state's outgoing transitions."""
    return counts.groupBy(*by, "start_state").agg(
        F.expr("sum(total_transitions) AS total")
    )


def transition_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add transition probabilities by normalizing the counts per start state."""
    outflow = F.sum("total_transitions").over(Window.partitionBy(*by, "start_state"))
    return counts.withColumn(
        "transition_probability", F.col("total_transitions") / outflow
    )


def transition_row_sums(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each state's outgoing transition count and probability sum, which should be 1."""
    return matrix.groupBy(*by, "start_state").agg(
        F.expr("sum(total_transitions) AS total_transitions"),
        F.expr("round(sum(transition_probability), 2) AS transition_probability_sum"),
    )


def validate_transition_matrix(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the matrix with a lazy assertion that each state's probabilities sum to 1."""
    row_sum = F.sum("transition_probability").over(
        Window.partitionBy(*by, "start_state")
    )
    message = (
        "concat('the transition probabilities of ', start_state, ' sum to ', _sum)"
    )
    check = f"assert_true(abs(_sum - 1) < {ROW_SUM_TOLERANCE}, {message}) IS NULL"
    return matrix.withColumn("_sum", row_sum).where(check).drop("_sum")


def transition_graph(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """List each state's successors in descending order, with a parallel array of probabilities."""
    edges = "sort_array(collect_list(struct(end_state, transition_probability)), false)"
    return matrix.groupBy(*by, "start_state").agg(
        F.expr(f"{edges}.end_state AS next_stages"),
        F.expr(
            f"{edges}.transition_probability AS next_stage_transition_probabilities"
        ),
    )


def transition_pivot(matrix: DataFrame) -> DataFrame:
    """Pivot the matrix to dense form, with null for unobserved transitions.

    End states are stored in an array rather than as columns, because channel names that differ
    only in case would be ambiguous column names in Spark.
    """
    end_states = matrix.agg(F.expr("sort_array(collect_set(end_state))")).scalar()
    edges = F.collect_list(F.struct("end_state", "transition_probability"))
    cells = F.map_from_entries(edges).alias("cells")
    return (
        matrix.groupBy("start_state")
        .agg(cells)
        .withColumn("end_states", end_states)
        .selectExpr(
            "start_state",
            "end_states",
            "transform(end_states, to -> cells[to]) AS probabilities",
        )
    )


def removal_graph(matrix: DataFrame) -> DataFrame:
    """Build one graph per channel, dropping its row and redirecting its incoming edges to Null."""
    channels = matrix.where(~F.col("start_state").isin(*RESERVED_STATES)).agg(
        F.collect_set("start_state")
    )
    rerouted = f"transform(next_stages, to -> IF(to = removed_channel, '{NON_CONVERSION}', to))"
    return (
        transition_graph(matrix)
        .withColumn("channels", channels.scalar())
        .selectExpr("*", "explode(channels) AS removed_channel")
        .where("removed_channel != start_state")
        .selectExpr(
            "removed_channel",
            "start_state",
            f"{rerouted} AS next_stages",
            "next_stage_transition_probabilities",
        )
    )


def pack_chains(
    matrix: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each chain into one row, with ``edges`` sorted by state in descending order.

    A chain over the edge limit raises an error before its edges are collected into a row. Without
    ``by``, the task stops fetching as soon as the limit is exceeded.
    """
    limit = max_chain_edges(matrix.sparkSession)
    message = f"'a chain has more than {limit} edges; raise {CHAIN_EDGES_SETTING}'"
    fields = ", ".join(["start_state", "end_state", "transition_probability", *extra])
    edges = matrix if by else matrix.limit(limit + 1)
    return (
        edges.withColumn("_edges", F.count("*").over(Window.partitionBy(*by)))
        .where(f"assert_true(_edges <= {limit}, {message}) IS NULL")
        .groupBy(*by)
        .agg(F.expr(f"sort_array(collect_list(struct({fields})), false) AS edges"))
        .where("size(edges) > 0")
    )


def shard_chains(
    chains: DataFrame, num_shards_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replicate each packed chain across shards so that its solves can run in parallel.

    ``num_shards_expr`` is a SQL expression for the shard count, given ``edges`` and the number of
    ``states``. Each replica has its index in ``shard`` and the shard count in ``shards``.
    """
    return (
        chains.selectExpr(
            "*", "bigint(size(array_distinct(edges.start_state))) AS states"
        )
        .selectExpr("*", f"int(ceil({num_shards_expr})) AS shards")
        .selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        .repartition(*by, "shard")
    )


def solve_chains(
    chains: DataFrame,
    solver: Callable[..., list[tuple]],
    schema: str,
    by: Sequence[str] = (),
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Run ``solver`` on every packed chain on the executors, with many chains per Arrow batch.

    It is called with arrays of start states, end states and probabilities, then the values of the
    columns in ``arguments``, and returns rows matching ``schema``.
    """
    result_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def solve(*columns: pa.Array) -> pa.Array:
        values = (column.to_numpy(zero_copy_only=False) for column in columns)
        return pa.array([solver(*chain) for chain in zip(*values)], arrow_type)

    edge_columns = (
        "edges.start_state",
        "edges.end_state",
        "edges.transition_probability",
    )
    return chains.select(*by, F.inline(solve(*edge_columns, *arguments)))

"""An interpretable regression tree with exact splits at any row count or feature cardinality.

Features are not binned. At each level, rows are aggregated by node, feature and value. Cumulative sums over the
globally sorted aggregates then give the gain of a split between every pair of adjacent values.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    var_pop,
    when,
)

from storypulse.domain import MODEL_INPUTS
from storypulse.functions.arrays import literal_array
from storypulse.functions.numeric import varies
from storypulse.operators.ranking import with_running_totals
from storypulse.operators.reshape import create_local_dataframe

DEPTH = 6

# Nodes are embedded in the query plan as literals, and their count doubles with every level.
MAX_DEPTH = 16

# Splits are tied if their gains differ by less than this fraction of the node's sum of squares.
_TIE_TOLERANCE = 1e-9


@dataclass
class _Node:
    """Node ``number`` has children ``2 * number`` and ``2 * number + 1``, at list indices ``left`` and ``left + 1``.

    ``below`` is the split feature's maximum in the left child, and ``above`` is its minimum in the right child.
    """

    number: int
    parent: int
    left: int
    rows: int = 0
    mean: float = 0.0
    squares: float = 0.0
    input: int | None = None
    below: float = math.inf
    above: float = math.inf

    @property
    def threshold(self) -> float | None:
        """The midpoint of ``below`` and ``above``, kept strictly less than ``above``. None for a leaf."""
        midpoint = min(
            self.below / 2 + self.above / 2, math.nextafter(self.above, self.below)
        )
        return None if self.input is None else midpoint


@dataclass(frozen=True)
class RuleTree:
    """A fitted regression tree. ``nodes`` is empty if there were no training rows."""

    inputs: Sequence[str]
    nodes: Sequence[_Node]

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its row count, mean target and, for internal nodes, its split."""
        rows = [
            (
                node.number,
                node.number.bit_length() - 1,
                node.rows,
                node.mean,
                self._name(node),
                node.threshold,
            )
            for node in self.nodes
        ]
        schema = "node bigint, depth int, posts bigint, mean_log_notes double, feature string, threshold double"
        return create_local_dataframe(spark, rows, schema)

    def rule_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per leaf with its rule as a SQL predicate and its rank (``place``) by descending mean."""
        leaves = sorted(
            (node for node in self.nodes if node.input is None),
            key=lambda leaf: (-leaf.mean, leaf.number),
        )
        rows = [
            (rank, leaf.number, self._rule(leaf), leaf.rows, leaf.mean)
            for rank, leaf in enumerate(leaves, 1)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "place int, node bigint, rule string, posts bigint, mean_log_notes double",
        )

    def _name(self, node: _Node) -> str | None:
        return None if node.input is None else self.inputs[node.input]

    def _rule(self, node: _Node) -> str:
        """Build a node's SQL predicate, keeping only the deepest (tightest) bound per feature and direction."""
        bounds = {}
        while node.number > 1:
            operator = ">" if node.number % 2 else "<="
            node = self.nodes[node.parent]
            bounds.setdefault(f"{self._name(node)} {operator}", node.threshold)
        return (
            " and ".join(
                f"{bound} {value!r}" for bound, value in reversed(bounds.items())
            )
            or "true"
        )


def _lookup_node_field(
    nodes: Sequence[_Node], field: str, data_type: str, node_idx: Column | None = None
) -> Column:
    return literal_array([getattr(node, field) for node in nodes], data_type)[
        col("at") if node_idx is None else node_idx
    ]


def _route_to_frontier(
    df: DataFrame, nodes: Sequence[_Node], frontier_start: int
) -> DataFrame:
    """Return the rows that reach ``nodes[frontier_start:]``, with their node index in the ``at`` column."""
    goes_right = col("values")[
        _lookup_node_field(nodes, "input", "int")
    ] > _lookup_node_field(nodes, "below", "double")
    child_idx = _lookup_node_field(nodes, "left", "int") + when(
        goes_right, 1
    ).otherwise(0)
    routed_df = df.withColumn("at", lit(0))
    for _ in range(nodes[-1].number.bit_length() - 1):
        routed_df = routed_df.withColumn("at", child_idx)
    # Use explode instead of a filter: predicate pushdown would repeat the traversal for every reference to ``at``.
    return routed_df.withColumn(
        "at", explode(when(col("at") >= frontier_start, array("at")))
    )


def _update_node_statistics(routed_df: DataFrame, nodes: Sequence[_Node]) -> None:
    """Set each frontier node's row count, mean and sum of squares, and its parent's ``above``, in place."""
    parent_split_value = col("values")[
        _lookup_node_field(
            nodes, "input", "int", _lookup_node_field(nodes, "parent", "int")
        )
    ]
    sum_of_squares = when(
        varies(col("target")), var_pop("target") * count("*")
    ).otherwise(0.0)
    stats_df = routed_df.groupBy("at").agg(
        F.min(parent_split_value), count("*"), avg("target"), sum_of_squares
    )
    for node_idx, min_value, *moments in stats_df.collect():
        node = nodes[node_idx]
        node.rows, node.mean, node.squares = moments
        if node_idx and node.number % 2:
            nodes[node.parent].above = min_value


def _find_best_splits(
    routed_df: DataFrame, nodes: Sequence[_Node]
) -> list[tuple[int, int, float]]:
    """Return (node index, feature index, maximum value in the left child) for each splittable node."""
    deviation = col("target") - _lookup_node_field(nodes, "mean", "double")
    exploded_df = routed_df.filter(
        _lookup_node_field(nodes, "squares", "double") > 0
    ).select(
        "at", deviation.alias("deviation"), posexplode("values").alias("input", "value")
    )
    sums_df = exploded_df.groupBy("at", "input", "value").agg(
        count("*").alias("n"), F.sum("deviation").alias("s")
    )
    candidates_df = with_running_totals(
        sums_df, ["at", "input"], asc("value"), ["n", "s"]
    ).filter("n_so_far < n_total")
    gain = expr(
        "pow(s_so_far, 2) / n_so_far + try_divide(pow(s_total - s_so_far, 2), n_total - n_so_far)"
    )
    top_df = candidates_df.withColumn("gain", gain)
    tolerance = _TIE_TOLERANCE * _lookup_node_field(nodes, "squares", "double")
    for window in Window.partitionBy("at", "input", "slice"), Window.partitionBy("at"):
        top_df = top_df.withColumn("top", F.max("gain").over(window)).filter(
            col("gain") >= col("top") - tolerance
        )
    best_df = top_df.groupBy("at").agg(F.min(struct("input", "value")).alias("first"))
    return sorted(best_df.select("at", "first.*").collect())


def fit_rule_tree(
    df: DataFrame,
    depth: int = DEPTH,
    inputs: Sequence[str] = MODEL_INPUTS,
    target: str = "log_notes",
) -> RuleTree:
    """Fit a regression tree. Features and targets must be finite, and the data is scanned twice per level.

    A node becomes a leaf at ``depth``, or if its target or all its features are constant. Otherwise it uses the split
    that minimizes the residual sum of squares, with ties broken by feature order and then by lowest value.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"A tree of rules has a depth from 0 to {MAX_DEPTH}.")
    df = df.select(
        array(*inputs).cast("array<double>").alias("values"),
        col(target).alias("target"),
    )
    nodes = [_Node(number=1, parent=0, left=0)]
    frontier_start = 0
    while frontier_start < len(nodes):
        routed_df = _route_to_frontier(df, nodes, frontier_start)
        frontier_start = len(nodes)
        _update_node_statistics(routed_df, nodes)
        for node_idx, feature_idx, left_max in (
            _find_best_splits(routed_df, nodes)
            if nodes[-1].number.bit_length() <= depth
            else ()
        ):
            node = nodes[node_idx]
            node.input, node.below, node.left = feature_idx, left_max, len(nodes)
            nodes += [
                _Node(2 * node.number + side, parent=node_idx, left=node.left + side)
                for side in (0, 1)
            ]
    return RuleTree(list(inputs), nodes if nodes[0].rows else [])

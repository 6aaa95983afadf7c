"""Inspect physical plans."""

from pyspark.sql import DataFrame

# Operators that compare all pairs of rows or evaluate Python UDFs row by row.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# Force large-table execution paths on small tables: disable broadcast joins and partition
# coalescing, and lower the skew threshold to a few kilobytes.
LARGE_TABLE_SETTINGS = {
    "spark.hireloom.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if `df` has been collected)."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the physical plan contains none of the `UNSCALABLE_OPERATORS`."""
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def find_unaggregated_shuffles(df: DataFrame, table_name: str) -> list[str]:
    """Return the exchanges that shuffle rows from `table_name` before any aggregation."""
    exchanges = []

    def has_unaggregated_rows(node) -> bool:
        children = node.children()
        child_results = [
            has_unaggregated_rows(children.apply(index))
            for index in range(children.size())
        ]
        if node.nodeName() == "Exchange" and any(child_results):
            exchanges.append(node.simpleString(100))
        if node.nodeName().startswith("Scan parquet"):
            return table_name in node.relation().location().rootPaths().toString()
        return any(child_results) and "Aggregate" not in node.nodeName()

    has_unaggregated_rows(df._jdf.queryExecution().executedPlan().initialPlan())
    return exchanges


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the shuffle records written by exchanges that include `column`."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())

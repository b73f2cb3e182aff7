"""Inspect physical plans for broadcasts and for operators applied to deliveries before aggregation."""

import re

from pyspark.sql import DataFrame

# Matches the filter that keeps only Bloom filter hits; the complementary filter starts with NOT.
_BITS_FILTER_PATTERN = re.compile(r"Filter .*(?<!NOT )\(\(_bits#")


def get_physical_plan(df: DataFrame):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def get_scan_operator_paths(dfs: list[DataFrame], column: str) -> list[list[str]]:
    """For each scan of a table with ``column``, list the operators up to the first hash aggregate or Bloom filter."""

    def collect_paths(node) -> list[list[str]]:
        if node.nodeName().startswith("Scan parquet"):
            return (
                [[]]
                if column in list(node.relation().dataSchema().fieldNames())
                else []
            )
        children = node.children()
        child_paths = [
            path
            for index in range(children.size())
            for path in collect_paths(children.apply(index))
        ]
        name = node.nodeName()
        if (
            name == "HashAggregate"
            or name == "Filter"
            and _BITS_FILTER_PATTERN.match(node.simpleString(1000))
        ):
            name = "reduced"
        return [path if "reduced" in path else [*path, name] for path in child_paths]

    paths = [path for df in dfs for path in collect_paths(get_physical_plan(df))]
    assert paths
    return paths


def get_delivery_scan_operators(dfs: list[DataFrame]) -> set[str]:
    return {
        operator
        for path in get_scan_operator_paths(dfs, "over_no")
        for operator in path
    }


def get_broadcast_columns(dfs: list[DataFrame]) -> set[str]:
    """Return the columns broadcast in the initial plans, before adaptive execution has runtime statistics."""

    def collect_columns(node) -> set[str]:
        if node.nodeName() == "BroadcastExchange":
            return set(node.schema().fieldNames())
        children = node.children()
        return {
            name
            for index in range(children.size())
            for name in collect_columns(children.apply(index))
        }

    assert dfs
    return {name for df in dfs for name in collect_columns(get_physical_plan(df))}

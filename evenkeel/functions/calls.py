"""Detect column expressions that are simple Spark function calls."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession


def parse_function_call(column: Column) -> tuple[str | None, list[Column]]:
    """Return the name and arguments of a call such as ``F.sum("amount")``, unwrapping aliases.

    Any other expression, including a DISTINCT call, returns ``(None, [])``. PySpark has no
    accessor for this information, so it is read from the column's Java node.
    """
    node = column._jc.node()
    while node.productPrefix() == "Alias":
        node = node.child()
    if node.productPrefix() != "UnresolvedFunction" or node.isDistinct():
        return None, []
    java_column_cls = getattr(SparkSession.active()._jvm, "org.apache.spark.sql.Column")
    arguments = node.arguments()
    columns = [
        Column(java_column_cls(arguments.apply(i))) for i in range(arguments.size())
    ]
    return node.functionName().lower(), columns


def is_literal(column: Column) -> bool:
    return column._jc.node().productPrefix() == "Literal"

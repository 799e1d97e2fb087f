"""Capture the scans and shuffles that Spark executes within a block of code."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tests.support.frames import session_settings


@dataclass
class ExecutionSummary:
    """Operators from each final physical plan, stored in ``nodes`` as (name, details) pairs."""

    nodes: list[tuple[str, str]] = field(default_factory=list)

    def _count(self, operator_name: str, pattern: str) -> int:
        return sum(
            name == operator_name and bool(re.search(pattern, details))
            for name, details in self.nodes
        )

    def shuffles_of(self, column_pattern: str) -> int:
        """Count the shuffles with an input column whose name matches the pattern."""
        return self._count("Exchange", rf"Input .*\b(?:{column_pattern})#")

    def scans_of(self, column: str) -> int:
        """Count the Parquet scans that read the column."""
        return self._count("Scan parquet", rf"Output .*\b{column}#")


def _parse_final_plan_nodes(description: str) -> Iterator[tuple[str, str]]:
    tree, *details = description.split("\n\n")
    final_node_ids = set(re.findall(r"\((\d+)\)", tree.split("== Initial Plan ==")[0]))
    for detail in details:
        heading = re.match(r"\s*\((\d+)\) ([\w ]+)", detail)
        if heading and heading[1] in final_node_ids:
            yield heading[2].strip(), detail


@contextmanager
def executions(spark: SparkSession) -> Iterator[ExecutionSummary]:
    """Yield an ``ExecutionSummary`` that is populated when the context exits."""
    store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        jvm_executions = store.executionsList()
        return [jvm_executions.apply(i) for i in range(jvm_executions.size())]

    summary = ExecutionSummary()
    previous_ids = {execution.executionId() for execution in list_executions()}
    with session_settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield summary
    for execution in list_executions():
        if execution.executionId() not in previous_ids:
            summary.nodes += _parse_final_plan_nodes(
                execution.physicalPlanDescription()
            )

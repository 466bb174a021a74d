"""Inspect the physical plans of a job's intermediate writes and of the DataFrames it returns."""

import re
from dataclasses import dataclass, field
from unittest.mock import patch


@dataclass
class Step:
    """An operator in a physical plan."""

    name: str
    arguments: str
    inputs: list["Step"] = field(default_factory=list)

    def nearest_exchanges(self):
        """Yield the nearest upstream shuffles, skipping scalar subqueries as they supply no rows."""
        for child in self.inputs:
            if child.name == "Exchange":
                yield child
            elif child.name != "Subquery":
                yield from child.nearest_exchanges()


def _inspect_job_outputs(spark, job, inspect):
    """Inspect each DataFrame just before the job writes it, and then those that the job returns."""
    df_class = type(spark.range(0))
    write_inspections = []
    get_writer = df_class.write.fget

    def intercept_write(rows):
        write_inspections.append(inspect(rows.select("*")))
        return get_writer(rows)

    with patch.object(df_class, "write", property(intercept_write)):
        result_dfs = job()
    return write_inspections + [inspect(df.select("*")) for df in result_dfs]


def _steps(rows):
    operators, stack = [], []
    plan_text = rows._jdf.queryExecution().executedPlan().toString()
    for indent, name, arguments in re.findall(
        r"(?m)^([ :+-]*)(?:\*\(\d+\) )?(\w+)(.*)", plan_text
    ):
        operator = Step(name, arguments)
        while stack and stack[-1][0] >= len(indent):
            stack.pop()
        if stack:
            stack[-1][1].inputs.append(operator)
        stack.append((len(indent), operator))
        operators.append(operator)
    return operators


def get_plan_operators(spark, job):
    """Return the operators in all of a job's plans. The job must return a list of DataFrames."""
    return [
        operator
        for plan in _inspect_job_outputs(spark, job, _steps)
        for operator in plan
    ]


def _get_max_output_rows(rows):
    rows.collect()
    max_rows = 0
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return max_rows


def get_max_operator_rows(spark, job):
    """Return the largest output row count of any operator. The job must return a list of DataFrames."""
    return max(_inspect_job_outputs(spark, job, _get_max_output_rows))

"""Helpers for inspecting the physical plans of the DataFrames a job materializes."""

import contextlib
import io
import re


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def record_plans(monkeypatch, function_name: str, *modules) -> list[str]:
    """Patch ``function_name`` in each module to record the plan of every DataFrame it receives."""
    plans = []
    original = getattr(modules[0], function_name)

    def record_and_call(df):
        plans.append(explain_plan(df))
        return original(df)

    for module in modules:
        monkeypatch.setattr(module, function_name, record_and_call)
    return plans


def get_node_input_columns(node_type: str, *plans: str) -> list[str]:
    """Return the input columns of each plan node of the given type, such as ``Exchange``."""
    return re.findall(rf"\) {node_type}\nInput \[\d+\]: (.*)", "".join(plans))

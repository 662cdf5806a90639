"""Reading physical plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return plan.getvalue()


def get_plan_operators(rows: DataFrame) -> list[str]:
    """The operators in the order in which they run."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(rows), re.MULTILINE)


def get_shuffle_keys(rows: DataFrame) -> list[list[str]]:
    """The columns in the key of each shuffle, in the order in which the shuffles run."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", get_query_plan(rows))
    ]

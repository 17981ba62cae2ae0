"""Intermediate tables of the operators, in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelog.plans.common import write_table
from tidelog.sources.state import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table and read back: later steps neither compute it again nor
    depend on the executors that did."""
    return write_table(df, work_dir(df.sparkSession, f"llm-{name}"))


def columns_of(df: DataFrame, **wanted: str) -> DataFrame:
    """Only the named columns, renamed; whatever else the table holds cannot clash."""
    return df.select(*(df[c].alias(name) for name, c in wanted.items()))

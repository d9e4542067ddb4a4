"""Keeping a table's own columns apart from those that an operator works with."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let `operator` use names that begin with an underscore, whatever columns its first argument has."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        aside = {c: f"input {c}" for c in docs.columns if c.startswith("_")}
        if not aside:
            return operator(docs, *args, **kwargs)
        result = operator(docs.withColumnsRenamed(aside), *args, **kwargs)
        return result.withColumnsRenamed({given: c for c, given in aside.items()})

    return run

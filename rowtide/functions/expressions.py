"""Helpers for composing column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines a column expression at every reference. Aggregating an empty array passes the
    initial value straight to the finish function, which binds it to a lambda variable.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def bind(body: str, **bindings: Column) -> Column:
    """Like ``let``, but for a SQL expression that references each binding as ``arg.<name>``."""
    bindings_struct = F.struct(
        *(column.alias(name) for name, column in bindings.items())
    )
    return F.call_function(
        "aggregate",
        F.array(),
        bindings_struct,
        F.expr("(kept, _) -> kept"),
        F.expr(f"arg -> {body}"),
    )


def typed_literal(value: dict | list, data_type: str) -> Column:
    """Convert a nested Python value to a constant-folded literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_sorted_csv(values: Column) -> Column:
    """Sort an array's non-null strings and join them with commas."""
    return F.array_join(F.sort_array(values), ",")


def safe_folder_name(name: Column) -> Column:
    """Return ``name`` if it is safe in a directory name on any file system, otherwise its hash."""
    return F.when(name.rlike(r"\A[A-Za-z0-9][\w.-]{0,127}\z"), name).otherwise(
        F.sha2(name, 256)
    )

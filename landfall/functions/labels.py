"""Expressions that assign labels from ordered rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def first_label(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first matching rule. A null condition is treated as false."""
    return coalesce(*_build_label_columns(rules), lit(otherwise))


def all_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules in order, or an empty array if none match."""
    return array_compact(array(*_build_label_columns(rules)))


def _build_label_columns(rules: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in rules.items()]

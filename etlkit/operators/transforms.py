"""Named whole-table transformations, looked up by case-insensitive name.

A transformation is a function from DataFrame to DataFrame, applied with
DataFrame.transform.  Setting a column that exists replaces it in place;
otherwise it is added at the end.  "wordcount" returns a table of its own, the
word counts of the column `value`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.operators.wordcount import word_frequency

Transformation = Callable[[DataFrame], DataFrame]

# Labels and constants the named transformations write.
LABEL_COLUMN = "transformation_type"
DEFAULT_LABEL = "DefaultTransformation"
CUSTOM_LABEL = "CustomTransformation"
CITY_COLUMN = "city"
CITY_VALUE = "Ahmedabad"


def set_constant(column: str, value) -> Transformation:
    def apply(df: DataFrame) -> DataFrame:
        return df.withColumn(column, F.lit(value))

    return apply


default_transformation = set_constant(LABEL_COLUMN, DEFAULT_LABEL)
custom_transformation = set_constant(LABEL_COLUMN, CUSTOM_LABEL)
custom_city_transformation = set_constant(CITY_COLUMN, CITY_VALUE)

REGISTRY: dict[str, Transformation] = {
    "default": default_transformation,
    "custom": custom_transformation,
    "customcity": custom_city_transformation,
    "wordcount": word_frequency,
}


def get_transformation(name: str) -> Transformation:
    try:
        return REGISTRY[name.lower()]
    except KeyError:
        known = ", ".join(sorted(REGISTRY))
        raise ValueError(f"unknown transformation {name!r}; known: {known}") from None


def run_transformations(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Apply the named transformations in order; every name is resolved before
    any is applied, so an unknown name fails without a partial result."""
    steps = [get_transformation(n) for n in names]
    for step in steps:
        df = df.transform(step)
    return df

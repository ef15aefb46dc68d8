"""Helpers for selecting, cleaning and assembling feature columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spendcast.functions.columns import array_literal, quoted
from spendcast.functions.numbers import finite_or_null, is_finite
from spendcast.schemas import FEATURES, TARGET

# Numeric columns in the training data that hold identifiers or the target.
_NON_FEATURE_COLUMNS = ("row_id", "write_id", "customer_id", "fold", TARGET)


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the feature names of a training DataFrame: all numeric columns except IDs and the target."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in _NON_FEATURE_COLUMNS]


def finite_features(names: Iterable[str] = FEATURES) -> list[Column]:
    """Replace NaN and infinities with null in each feature, preserving its name and type."""
    return [finite_or_null(name) for name in names]


def has_label() -> Column:
    """Check whether a training row has a finite target."""
    return is_finite(TARGET)


def feature_array(names: Iterable[str] = FEATURES) -> Column:
    """Assemble the feature columns into an array of doubles, the input format of the models."""
    return F.expr(f"cast(array({', '.join(map(quoted, names))}) AS array<double>)")


def feature_columns(array_col: str = "features") -> list[Column]:
    """Expand a feature array into one column per feature."""
    return [
        F.expr(f"{array_col}[{index}] AS {name}") for index, name in enumerate(FEATURES)
    ]


def feature_names_array(names: Sequence[str] = FEATURES) -> Column:
    """Return the feature names as an array literal, in feature array order."""
    return array_literal(names, "string")

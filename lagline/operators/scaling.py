"""Z-score and min-max scaling of scalar columns using per-key statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_scaling(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``<column>_mean``, ``_deviation``, ``_least`` and ``_greatest`` for each column, per key.

    Uses the population standard deviation. For a constant column, the mean is exactly its value and the stddev is 0.
    """
    agg_exprs = []
    for name in columns:
        is_constant = f"min({name}) = max({name})"
        agg_exprs += [
            f"if({is_constant}, min({name}), avg({name})) AS {name}_mean",
            f"if({is_constant}, 0D, stddev_pop({name})) AS {name}_deviation",
            f"min({name}) AS {name}_least",
            f"max({name}) AS {name}_greatest",
        ]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


@dataclass(frozen=True)
class ColumnScaler:
    """Scales values using the statistics of ``column``, which must already be joined to the rows.

    A constant column scales to null. With ``keep_constant``, it is centred and divided by 1 instead.
    """

    column: str
    keep_constant: bool = False

    def zscore(self, value: str | None = None) -> Column:
        return expr(
            f"({value or self.column} - {self.column}_mean) / {self._deviation}"
        )

    def from_zscore(self, value: str) -> Column:
        return expr(f"{value} * {self._deviation} + {self.column}_mean")

    def minmax(self, value: str | None = None) -> Column:
        return expr(f"({value or self.column} - {self.column}_least) / {self._range}")

    def from_minmax(self, value: str) -> Column:
        return expr(f"{value} * {self._range} + {self.column}_least")

    @property
    def _deviation(self) -> str:
        return self._divisor(f"{self.column}_deviation")

    @property
    def _range(self) -> str:
        return self._divisor(f"{self.column}_greatest - {self.column}_least")

    def _divisor(self, scale: str) -> str:
        return f"if({scale} = 0, {'1D' if self.keep_constant else 'NULL'}, {scale})"

"""Median imputation fitted on one split and applied to all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the exact median of each column, NULLs ignored, repeats counted.

    An even count gives the mean of the two middle values (1, 2, 3, 4 gives 2.5). A
    column that is NULL in every row raises an error when the row is computed. The
    median state is a value -> count map per column, merged map-side; the columns here
    are codes and small counts, so it stays small whatever the row count.
    """
    medians = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in cols])
    return medians.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"cannot fit a median: column {c} has no values")))
            .otherwise(F.col(c))
            .cast("double")
            .alias(c)
            for c in cols
        ]
    )


def impute_medians(df: DataFrame, medians: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replaces NULLs in ``cols`` by the fitted medians. The medians are one row of
    numbers: they are read once and enter the plan as constants."""
    fitted = medians.select(*cols).first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(fitted[c]))) for c in cols})

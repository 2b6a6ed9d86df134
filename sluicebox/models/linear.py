"""Single-pass ordinary least squares regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.columns import sum_of
from sluicebox.sources.datasets import collect_config_rows, from_rows

INTERCEPT = "(intercept)"


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Fit one ``coefficient`` per ``term``, including the intercept. Empty input returns no rows.

    Spark aggregates the means and covariances, and only that small linear system is solved on
    the driver. Constant or collinear features are allowed. All values must be finite.
    """
    columns = [*features, target]
    means, covariances = df.agg(
        F.array(*(F.avg(column) for column in columns)),
        F.array(
            *(
                F.covar_pop(feature, column)
                for feature in features
                for column in columns
            )
        ),
    ).first()
    terms = []
    if means[-1] is not None:
        cov_matrix = np.reshape(covariances, (len(features), len(columns)))
        slopes = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1])[0]
        intercept = means[-1] - float(slopes @ means[:-1])
        terms = [(INTERCEPT, intercept), *zip(features, slopes.tolist(), strict=True)]
    return from_rows(df.sparkSession, terms, "term string, coefficient double")


def predict_linear(model_df: DataFrame) -> Column:
    """Return the prediction column of a ``fit_linear`` model, or null if it had no training rows."""
    terms = [
        F.lit(row["coefficient"])
        * (1 if row["term"] == INTERCEPT else F.col(row["term"]))
        for row in collect_config_rows(model_df)
    ]
    return sum_of(terms) if terms else F.lit(None).cast("double")

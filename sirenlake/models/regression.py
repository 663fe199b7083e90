"""Linear regression of area crime rates on demographics."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenlake.operators.materialize import materialize_with_metrics
from sirenlake.plans.views import open_tables

PREDICTORS = ("poverty_pct", "median_age", "median_household_income")

# Relative singular value cutoff below which the standardized predictors are treated as collinear.
_RANK_TOLERANCE = 1e-12


def with_linear_fit(df: DataFrame, target: str, predictors: Sequence[str]) -> DataFrame:
    """Add each row's least-squares `fitted` value and the fit's `r_squared`.

    Coefficients are derived from means and covariances computed in one pass. The pseudo-inverse
    keeps the fitted values correct when predictors are constant or collinear.
    """
    columns = [*predictors, target]
    df, moments = materialize_with_metrics(
        df,
        **{f"mean {x}": F.avg(x) for x in columns},
        **{f"varies {x}": F.min(x) < F.max(x) for x in columns},
        **{f"{x} with {y}": F.covar_pop(x, y) for x, y in product(columns, repeat=2)},
    )
    fitted = F.lit(moments[f"mean {target}"]).cast("double")
    r_squared = None
    if moments[f"varies {target}"]:
        varying_cols = [x for x in columns if moments[f"varies {x}"]]
        covariance = np.array(
            [[moments[f"{x} with {y}"] for y in varying_cols] for x in varying_cols]
        )
        stddev = np.sqrt(covariance.diagonal())
        correlation = covariance / np.outer(stddev, stddev)
        target_corr = correlation[:-1, -1]
        std_coefs = np.linalg.lstsq(
            correlation[:-1, :-1], target_corr, rcond=_RANK_TOLERANCE
        )[0]
        r_squared = float(std_coefs @ target_corr)
        for x, slope in zip(
            varying_cols[:-1], std_coefs * stddev[-1] / stddev[:-1], strict=True
        ):
            fitted += (F.col(x) - moments[f"mean {x}"]) * float(slope)
    return df.withColumns(
        {"fitted": fitted, "r_squared": F.lit(r_squared).cast("double")}
    )


def crime_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress area crime rates on poverty, age and income, and report each area's residual."""
    tables = open_tables(spark, data_dir)
    demographics = tables.dim_demographics.select(
        "neighborhood_name", *PREDICTORS
    ).dropna()
    areas = tables.crime_per_capita.filter("total_crimes > 0").join(
        demographics, "neighborhood_name"
    )
    return with_linear_fit(areas, "crime_rate_per_10k", PREDICTORS).selectExpr(
        "neighborhood_name",
        "crime_rate_per_10k",
        "fitted AS expected_rate",
        "crime_rate_per_10k - fitted AS residual",
        "r_squared",
    )

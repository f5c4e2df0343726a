"""Market exposure per symbol: betas and factor loadings."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.numbers import clamp, dot_product, pearson_corr
from quoteflow.market.returns import MIN_HOURS, hourly_returns, build_return_vectors
from quoteflow.operators.ranking import (
    percentile_rank,
    upper_middle_rank,
    values_at_ranks,
)
from quoteflow.session import checkpoint_rows


def compute_betas(bronze: DataFrame, min_hours: int = MIN_HOURS) -> DataFrame:
    """Regress each symbol's returns on the market return, defined as the exact hourly median across symbols."""
    returns = checkpoint_rows(hourly_returns(bronze))
    median_bounds = values_at_ranks(
        returns,
        ["hour"],
        "log_return",
        {"low": percentile_rank(50), "high": upper_middle_rank},
    )
    hourly_market_returns = median_bounds.select(
        "hour", ((F.col("low") + F.col("high")) / 2).alias("market")
    )
    return (
        returns.join(F.broadcast(hourly_market_returns), "hour")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("hours"),
            F.try_divide(
                F.covar_pop("log_return", "market"), F.var_pop("market")
            ).alias("beta"),
            (pearson_corr("log_return", "market") ** 2).alias("r_squared"),
        )
        .where(F.col("hours") >= min_hours)
    )


def compute_factor_loadings(bronze: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading`` on the return matrix's first singular vector, and the fraction it explains.

    The SVD is distributed over symbols; only the factor (one value per hour) is collected to the driver.
    """
    vectors = checkpoint_rows(build_return_vectors(hourly_returns(bronze)))
    factor = F.lit(_first_singular_vector(vectors)).cast("array<double>")
    loadings = vectors.withColumn("loading", dot_product("vector", factor))
    sign = loadings.agg(F.when(F.sum("loading") < 0, -1).otherwise(1)).scalar()
    explained = clamp(F.col("loading") ** 2 / dot_product("vector", "vector"), 0.0, 1.0)
    return loadings.select(
        "symbol",
        (sign * F.col("loading")).alias("loading"),
        explained.alias("explained"),
    )


def _first_singular_vector(vectors: DataFrame) -> list[float]:
    if vectors.isEmpty():
        return []
    rows = MLUtils.convertVectorColumnsFromML(
        vectors.select(array_to_vector("vector").alias("row"))
    )
    return RowMatrix(rows).computeSVD(1).V.toArray()[:, 0].tolist()

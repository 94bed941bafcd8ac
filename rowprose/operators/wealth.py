"""An asset-based wealth index: the first principal component of ownership (Filmer and Pritchett, 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from rowprose.functions.literals import quoted


@dataclass(frozen=True)
class WealthIndex:
    """PCA `weights` and ownership `shares` for assets with nonzero variance. `yes` is the code for ownership."""

    weights: Mapping[str, float]
    shares: Mapping[str, float]
    yes: int = 1

    @classmethod
    def fit(cls, df: DataFrame, assets: Sequence[str], yes: int = 1) -> WealthIndex:
        """Fit the weights in one pass. Only the asset co-occurrence matrix is collected to the driver."""
        n_rows, cooccurrence = _cooccurrence_counts(df, assets, yes)
        owner_counts = np.diag(cooccurrence)
        varying_indices = np.flatnonzero((owner_counts > 0) & (owner_counts < n_rows))
        if not varying_indices.size:
            return cls({}, {}, yes)
        shares = owner_counts[varying_indices] / n_rows
        covariance = cooccurrence[
            np.ix_(varying_indices, varying_indices)
        ] / n_rows - np.outer(shares, shares)
        stddevs = np.sqrt(shares * (1 - shares))
        weights = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))[1][:, -1]
        if weights.sum() < 0:
            weights = -weights
        names = [assets[index] for index in varying_indices]
        return cls(
            dict(zip(names, weights.tolist(), strict=True)),
            dict(zip(names, shares.tolist(), strict=True)),
            yes,
        )

    def score(self) -> Column:
        """Return the weighted sum of a row's standardised indicators. Its mean over the training data is 0."""
        terms = ["0D"]
        for asset, weight in self.weights.items():
            share = self.shares[asset]
            coef = weight / (share * (1 - share)) ** 0.5
            terms.append(
                f"if({quoted(asset)} = {self.yes:d}, {coef * (1 - share)!r}D, {-coef * share!r}D)"
            )
        return expr(" + ".join(terms))


def _cooccurrence_counts(
    df: DataFrame, assets: Sequence[str], yes: int
) -> tuple[int, np.ndarray]:
    """Return the row count and a matrix of joint ownership counts for each pair of assets.

    Rows are pre-aggregated by ownership pattern. An extra always-true indicator provides the total row count.
    """
    indicators = ", ".join(
        [*(f"{quoted(asset)} <=> {yes:d}" for asset in assets), "true"]
    )
    patterns_df = df.groupBy(expr(f"array({indicators})").alias("owned")).count()
    owned_df = patterns_df.select(
        "*", posexplode("owned").alias("asset", "is_owned")
    ).filter("is_owned")
    sum_exprs = ", ".join(
        f"sum(if(owned[{index}], count, 0))" for index in range(len(assets) + 1)
    )
    counts = np.zeros((len(assets) + 1,) * 2, dtype=np.int64)
    for asset, row in (
        owned_df.groupBy("asset").agg(expr(f"array({sum_exprs})")).collect()
    ):
        counts[asset] = row
    return int(counts[-1, -1]), counts[:-1, :-1]

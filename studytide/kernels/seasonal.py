"""Piecewise linear trend with yearly seasonality for a single weekly time series.

Implements the additive model of Taylor and Letham, "Forecasting at Scale" (2018), with Gaussian priors,
so fitting reduces to one ridge regression and the prediction interval follows from its posterior.
"""

import numpy as np

DAYS_PER_YEAR = 365.25
YEARLY_HARMONICS = 10
# The trend has up to 25 changepoints within the first 80% of the history.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior standard deviations, with the series scaled to a maximum of 1 and time measured in years.
_SLOPE_PRIOR = 0.3
_SEASON_UNIT = 0.01
_MIN_NOISE = 1e-3


def fit_predict(
    days: np.ndarray,
    values: np.ndarray,
    target_days: np.ndarray,
    changepoint_scale: float,
    seasonality_scale: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the predictive mean and standard deviation for each of ``target_days``."""
    n, scale = len(days), np.abs(values).max() or 1.0
    observed = values / scale
    years = (np.concatenate([days, target_days]) - days[0]) / DAYS_PER_YEAR
    cutoff_idx = max(int(n * CHANGEPOINT_RANGE) - 1, 0)
    changepoints = years[
        np.linspace(0, cutoff_idx, min(MAX_CHANGEPOINTS, cutoff_idx) + 1)
        .round()
        .astype(int)[1:]
    ]
    orders = np.arange(1, YEARLY_HARMONICS + 1)
    angles = 2 * np.pi * years[:, None] * orders
    design = np.column_stack(
        [
            np.ones_like(years),
            years,
            np.maximum(years[:, None] - changepoints, 0),
            np.sin(angles),
            np.cos(angles),
        ]
    )
    x_train, x_pred = design[:n], design[n:]

    # Higher harmonics get tighter priors; otherwise extrapolation is unstable for series shorter than a year.
    seasonal = _SEASON_UNIT * seasonality_scale / orders
    priors = np.concatenate(
        [
            [np.inf, _SLOPE_PRIOR],
            np.full(len(changepoints), changepoint_scale),
            seasonal,
            seasonal,
        ]
    )
    noise_variance = max(np.diff(observed).var() / 2, _MIN_NOISE**2)
    gram = x_train.T @ x_train
    covariance = np.linalg.inv(gram + np.diag(noise_variance / priors**2))
    weights = covariance @ (x_train.T @ observed)

    residual_dof = max(n - (covariance * gram).sum(), 1.0)
    variance = ((observed - x_train @ weights) ** 2).sum() / residual_dof
    # In-sample points have already influenced the fit, so only future points add parameter uncertainty.
    leverage = np.where(
        target_days > days[-1], ((x_pred @ covariance) * x_pred).sum(axis=1), 0
    )
    return (
        x_pred @ weights * scale,
        np.sqrt(variance * (1 + np.maximum(leverage, 0))) * scale,
    )

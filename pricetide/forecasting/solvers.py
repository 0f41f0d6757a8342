"""Solvers for two models that SQL cannot express: a penalised changepoint trend and least absolute deviations (LAD).

Both run inside Spark tasks on Arrow batches that hold one daily series per row, as arrays of ascending days and
their prices. Series of similar length are stacked into rectangular arrays, so numpy fits hundreds of products per
call. A series of fewer than two days yields null.
"""

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Seasonality(NamedTuple):
    """A seasonality of `period` days with `order` Fourier pairs, fitted to series spanning at least `min_span` days."""

    period: float
    order: int
    min_span: int


# The additive model has changepoints in the first 80% of a series, plus weekly and yearly seasonality.
MAX_CHANGEPOINTS = 25
WEEKLY = Seasonality(period=7.0, order=3, min_span=14)
YEARLY = Seasonality(period=365.25, order=10, min_span=730)

# Assume at least 1% noise in the changepoint penalty. Otherwise changepoints would overfit the rounding to cents.
_MIN_NOISE_VARIANCE = 0.01**2
_CELLS_PER_STACK = 65_536
_SERIES_PER_STACK = 256
_MAX_LASSO_STEPS = 1_000
_SLOPE_BISECTIONS = 60


class _SeriesStack(NamedTuple):
    """Series of `n` days padded to equal width. `rows` holds their batch indices; `seen` is false for padding."""

    rows: np.ndarray
    day: np.ndarray
    y: np.ndarray
    seen: np.ndarray
    n: np.ndarray


class _Terms(NamedTuple):
    """The additive model's design matrix columns, or their coefficients, grouped by component along the last axis."""

    level: np.ndarray
    slope: np.ndarray
    weekly: np.ndarray
    yearly: np.ndarray
    bends: np.ndarray

    def places(self) -> "_Terms":
        """Return the column indices of each group in the concatenated matrix."""
        ends = np.cumsum([group.shape[-1] for group in self])
        return _Terms(*np.split(np.arange(ends[-1]), ends[:-1]))


def fit_additive_batch(
    days: pa.Array,
    prices: pa.Array,
    eval_days: pa.Array,
    settings: pa.Array,
    fields: list[str],
    refit: bool,
) -> pa.Array:
    """Fit each series once per setting and return a list of the requested `fields`, evaluated on `eval_days`.

    All rows must have the same number of `settings`, each a pair of changepoint and seasonality prior scales.
    """
    scales = settings.flatten().flatten().to_numpy().reshape(len(days), -1, 2)

    def fit_stack(stack: _SeriesStack) -> pa.Array:
        results = _fit_additive(
            stack, *_pad_lists(eval_days, stack.rows), scales[stack.rows], refit
        )
        fits = pa.StructArray.from_arrays(
            [_to_arrow(*results[name]) for name in fields], fields
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(fits) + 1, scales.shape[1]), fits
        )

    return _fit_in_stacks(days, prices, fit_stack)


def robust_lines(days: pa.Array, prices: pa.Array) -> pa.Array:
    """Fit a least absolute deviations line to each series."""
    return _fit_in_stacks(days, prices, _fit_robust_line)


def _fit_additive(
    stack: _SeriesStack,
    eval_days: np.ndarray,
    eval_mask: np.ndarray,
    scales: np.ndarray,
    refit: bool,
) -> dict:
    """Fit the additive model and return each output as (values, mask), in price units by series and setting."""
    first_day = stack.day[:, :1, None]
    span = np.ptp(stack.day, axis=1)[:, None, None]
    changepoint_idx = (
        np.arange(1, MAX_CHANGEPOINTS + 1) * (4 * stack.n // 5 - 1) // MAX_CHANGEPOINTS
    )
    is_candidate = np.diff(changepoint_idx, prepend=0)[:, None] > 0
    changepoint_days = np.take_along_axis(stack.day, changepoint_idx, 1)[:, None]

    def build_terms(day: np.ndarray) -> _Terms:
        t = (day[..., None] - first_day) / span
        hinges = np.maximum(
            t - np.where(is_candidate, (changepoint_days - first_day) / span, np.inf), 0
        )
        return _Terms(
            np.ones_like(t),
            t,
            _fourier_features(day, WEEKLY, span.min()),
            _fourier_features(day, YEARLY, span.min()),
            hinges,
        )

    max_price = stack.y.max(1, keepdims=True)
    scaled_coef, variance = _posterior_mode(
        build_terms(stack.day), stack.y / max_price, stack, scales, refit
    )
    coef = _Terms(*(group * max_price[..., None] for group in scaled_coef))
    components = _Terms(
        *(
            weights @ columns.mT
            for weights, columns in zip(coef, build_terms(eval_days))
        )
    )
    return {
        "level": (coef.level, None),
        "slope": (coef.slope / span, None),
        "weekly_terms": (coef.weekly, True),
        "yearly_terms": (coef.yearly, True),
        "bends": (coef.bends / span, is_candidate),
        "bend_days": (
            np.broadcast_to(changepoint_days, coef.bends.shape),
            is_candidate,
        ),
        "rmse": (np.sqrt(variance) * max_price, None),
        "trend": (
            components.level + components.slope + components.bends,
            eval_mask[:, None],
        ),
        "weekly": (components.weekly, eval_mask[:, None]),
        "yearly": (components.yearly, eval_mask[:, None]),
        "forecasted_price": (sum(components), eval_mask[:, None]),
    }


def _posterior_mode(
    terms: _Terms, y: np.ndarray, stack: _SeriesStack, scales: np.ndarray, refit: bool
) -> tuple[_Terms, np.ndarray]:
    """Return MAP coefficients and MSE under a Laplace prior on changepoints and a normal prior on Fourier terms.

    The penalties scale with the residual variance of a least-squares line. That variance still includes all trend
    changes and seasonality, so `refit` re-estimates it from the residuals of the first fit and solves again.
    """
    linear_design = (
        np.concatenate([terms.level, terms.slope], axis=-1) * stack.seen[..., None]
    )
    ols_coef = np.linalg.solve(
        linear_design.mT @ linear_design, linear_design.mT @ y[..., None]
    )
    columns = np.concatenate([*terms, y[..., None] - linear_design @ ols_coef], axis=-1)
    columns[~stack.seen] = 0

    # From here on there is one problem per series and setting. The settings of a series share its Gram matrix.
    n_series, n_settings, term_idx = *scales.shape[:2], terms.places()
    gram, n = (
        np.repeat(shared, n_settings, axis=0)
        for shared in (columns.mT @ columns, stack.n)
    )
    changepoint_scale, seasonality_scale = scales.reshape(-1, 2).T[..., None]
    noise_var = gram[:, -1, -1:] / n
    ridge = np.zeros((len(gram), term_idx.bends[0]))
    ridge[:, np.r_[term_idx.weekly, term_idx.yearly]] = np.maximum(
        noise_var / np.maximum(seasonality_scale**2, 1e-30), 1e-8
    )
    coef, rss = _fit_penalised(
        gram,
        ridge,
        noise_var / changepoint_scale,
        np.zeros((len(gram), MAX_CHANGEPOINTS)),
    )
    if refit:
        noise_var = np.minimum(
            noise_var,
            rss / np.maximum(n - np.count_nonzero(coef, axis=1, keepdims=True), 1),
        )
        # Cap each seasonal prior at its estimated signal variance, which shrinks seasonality that barely exceeds noise.
        for season_idx in filter(len, (term_idx.weekly, term_idx.yearly)):
            signal_var = (coef[:, season_idx] ** 2).mean(
                1, keepdims=True
            ) - 2 * noise_var / n
            ridge[:, season_idx] = np.maximum(
                ridge[:, season_idx], noise_var / np.maximum(signal_var, 1e-18)
            )
        coef, rss = _fit_penalised(
            gram,
            ridge,
            np.maximum(noise_var, _MIN_NOISE_VARIANCE) / changepoint_scale,
            coef[:, term_idx.bends],
        )

    coef = coef.reshape(n_series, n_settings, -1)
    coef[..., np.r_[term_idx.level, term_idx.slope]] += ols_coef.mT
    return _Terms(*(coef[..., group] for group in term_idx)), (rss / n).reshape(
        n_series, n_settings
    )


def _fit_penalised(
    gram: np.ndarray,
    ridge: np.ndarray,
    penalty: np.ndarray,
    changepoint_coef: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and the residual sum of squares from the Gram matrix of smooth terms, hinges and target.

    Given the changepoint coefficients, the smooth terms have a closed form. Eliminating them leaves a smaller lasso.
    """
    smooth = slice(ridge.shape[1])
    rest = slice(ridge.shape[1], None)
    normal_matrix = gram[:, smooth, smooth] + np.eye(ridge.shape[1]) * ridge[:, None]
    smooth_coef = np.linalg.solve(normal_matrix, gram[:, smooth, rest])
    reduced_gram = gram[:, rest, rest] - gram[:, rest, smooth] @ smooth_coef
    changepoint_coef = _solve_lasso(
        reduced_gram[:, :-1, :-1],
        reduced_gram[:, :-1, -1],
        penalty,
        changepoint_coef.copy(),
    )
    weights = np.concatenate([changepoint_coef, -np.ones_like(penalty)], axis=1)[
        ..., None
    ]
    weights = np.concatenate([-smooth_coef @ weights, weights], axis=1)
    return weights[:, :-1, 0], np.maximum(weights.mT @ gram @ weights, 0)[:, 0]


def _solve_lasso(
    gram: np.ndarray, target: np.ndarray, penalty: np.ndarray, coef: np.ndarray
) -> np.ndarray:
    """Minimise d'Gd/2 - c'd + penalty * |d|_1 per series with an active-set method, warm-started from `coef`.

    Each step activates the coefficient with the largest KKT violation, solves for the active set and moves
    towards that solution until an active coefficient reaches zero. Inactive coefficients are exactly zero.
    """
    sign = np.sign(coef)
    subproblem_solved = ~coef.any(1)
    pending = np.arange(len(coef))
    for _ in range(_MAX_LASSO_STEPS):
        neg_gradient = (
            target[pending] - (gram[pending] @ coef[pending, :, None])[..., 0]
        )
        violation = np.where(
            sign[pending] == 0,
            np.abs(neg_gradient) - penalty[pending] * (1 + 1e-6),
            -np.inf,
        )
        should_activate = subproblem_solved[pending] & (violation.max(1) > 1e-13)
        entering_idx = violation.argmax(1)[should_activate]
        sign[pending[should_activate], entering_idx] = np.sign(
            neg_gradient[should_activate, entering_idx]
        )
        pending = pending[should_activate | ~subproblem_solved[pending]]
        if not len(pending):
            break
        # Few changepoints are active at a time, so restrict the linear systems to the active set.
        active = np.argsort(sign[pending] == 0, stable=True)[
            :, : np.count_nonzero(sign[pending], axis=1).max(initial=1)
        ]
        active_idx = pending[:, None], active
        current = coef[active_idx]
        signs = sign[active_idx]
        system = gram[
            pending[:, None, None], active[..., None], active[:, None]
        ] * np.abs(signs[..., None] * signs[:, None])
        system += np.eye(active.shape[1]) * np.where(signs == 0, 1, 1e-13)[:, None]
        solution = np.linalg.solve(
            system,
            ((target[active_idx] - penalty[pending] * signs) * np.abs(signs))[
                ..., None
            ],
        )[..., 0]
        crosses_zero = solution * signs < 0
        step_limits = np.divide(
            current, current - solution, out=np.ones_like(current), where=crosses_zero
        )
        step = step_limits.min(1, keepdims=True)
        dropped = crosses_zero & (step_limits <= step)
        coef[active_idx] = np.where(dropped, 0, current + step * (solution - current))
        sign[active_idx] = np.where(dropped, 0, signs)
        subproblem_solved[pending] = ~dropped.any(1)
    return coef


def _fourier_features(day: np.ndarray, season: Seasonality, span: int) -> np.ndarray:
    """Return sine then cosine features of orders 1 to `season.order`, or no columns if the span is too short."""
    if span < season.min_span:
        return np.empty((*day.shape, 0))
    unique_days, inverse = np.unique(day, return_inverse=True)
    angle = (
        (2 * np.pi / season.period)
        * (unique_days % season.period)[:, None]
        * np.arange(1, season.order + 1)
    )
    return np.concatenate([np.sin(angle), np.cos(angle)], axis=-1)[inverse]


def _fit_robust_line(stack: _SeriesStack) -> pa.Array:
    """Fit LAD lines by bisecting on the gradient sign. With the median residual as level, loss is convex in slope."""
    x = (stack.day - stack.day[:, -1:]).astype(float)
    side_of_median = np.sign(2 * np.arange(x.shape[1]) - (stack.n - 1)) * stack.seen
    padded = np.where(stack.seen, stack.y, np.inf)
    high = np.ptp(stack.y, axis=1, keepdims=True)
    low = -high
    for _ in range(_SLOPE_BISECTIONS):
        slope = (low + high) / 2
        residual_order = np.argsort(padded - slope * x, axis=1)
        neg_gradient = (side_of_median * np.take_along_axis(x, residual_order, 1)).sum(
            1, keepdims=True
        )
        low = np.where(neg_gradient >= 0, slope, low)
        high = np.where(neg_gradient <= 0, slope, high)
    level = np.take_along_axis(
        np.sort(padded - slope * x, axis=1), (stack.n - 1) // 2, 1
    )
    mae = (np.abs(stack.y - level - slope * x) * stack.seen).sum(
        1, keepdims=True
    ) / stack.n
    return pa.StructArray.from_arrays(
        np.c_[slope, level, mae].T, ["slope_per_day", "level", "mean_abs_error"]
    )


def _fit_in_stacks(
    days: pa.Array, prices: pa.Array, fit_stack: Callable[[_SeriesStack], pa.Array]
) -> pa.Array:
    """Fit each stack and return the results in the original row order."""
    result_idx, results = np.full(len(days), -1), []
    for stack in _iter_stacks(days, prices):
        result_idx[stack.rows] = sum(map(len, results)) + np.arange(len(stack.rows))
        results.append(fit_stack(stack))
    return (
        pa.concat_arrays(results).take(pa.array(result_idx, mask=result_idx < 0))
        if results
        else pa.nulls(len(days))
    )


def _iter_stacks(days: pa.Array, prices: pa.Array) -> Iterator[_SeriesStack]:
    """Yield stacks of series with the same seasonalities and lengths within a factor of two."""
    lengths = days.value_lengths().fill_null(0).to_numpy()
    rows = np.flatnonzero(lengths >= 2)
    all_days = days.values.to_numpy()
    offsets = days.offsets.to_numpy()
    spans = all_days[offsets[rows + 1] - 1] - all_days[offsets[rows]]
    bucket_keys = np.c_[
        2 ** np.ceil(np.log2(lengths[rows])),
        np.digitize(spans, [WEEKLY.min_span, YEARLY.min_span]),
    ]
    for bucket_key in np.unique(bucket_keys, axis=0):
        bucket_rows = rows[(bucket_keys == bucket_key).all(1)]
        stack_size = int(
            np.clip(_CELLS_PER_STACK // bucket_key[0], 1, _SERIES_PER_STACK)
        )
        for stack_rows in np.split(
            bucket_rows, range(stack_size, len(bucket_rows), stack_size)
        ):
            yield _SeriesStack(
                stack_rows,
                _pad_lists(days, stack_rows)[0],
                *_pad_lists(prices, stack_rows),
                lengths[stack_rows, None],
            )


def _pad_lists(lists: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty lists at `rows` as a 2D array, each padded with its last value, and a validity mask."""
    offsets = lists.offsets.to_numpy()
    starts = offsets[rows, None]
    ends = offsets[rows + 1, None]
    indices = starts + np.arange((ends - starts).max())
    return lists.values.to_numpy()[np.minimum(indices, ends - 1)], indices < ends


def _to_arrow(values: np.ndarray, mask: np.ndarray | bool | None) -> pa.Array:
    """Return one Arrow entry per series and setting: a scalar if `mask` is None, else a list of the selected values."""
    if mask is None:
        return pa.array(values.ravel())
    mask = np.broadcast_to(mask, values.shape)
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(mask.sum(-1))], values[mask])

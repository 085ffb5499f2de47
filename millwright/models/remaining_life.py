"""Estimate time to the next breakdown with a piecewise exponential survival model.

Hazard rates are fitted for a few wear levels and a few periods after the wear was observed, and
are interpolated between levels. This assumes no particular hazard shape: a worn component can be
likely to fail within days, yet return to normal risk once it has survived them.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from millwright.functions.sql import exprs, literal, struct_array
from millwright.functions.times import DAY, day_start, elapsed, utc_day
from millwright.models.condition import BASELINE_DAYS, RISES, daily_condition
from millwright.operators.joins import union_all

# Wear ranges from 0 to 1, and periods are in days.
WEAR_LEVELS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0)
PERIODS = tuple(pairwise((0.0, 1.0, 2.0, 4.0, math.inf)))
PRIOR_DAYS = 2

QUANTILES = {"days_left_p10": 0.1, "days_left_p50": 0.5, "days_left_p90": 0.9}
PLANNING_DAYS = 7
WEAR_THRESHOLD = 0.3

# Breakdowns per day, indexed as [period][wear level].
HazardRates = list[list[float]]


def build_survival_samples(
    health: DataFrame,
    breakdowns: DataFrame,
    as_of: date,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Return `wear` and days survived (`lasted`) per component and reporting day before `as_of`.

    `failed` is false for right-censored samples, where no breakdown had followed by `as_of`.
    `broke_down` flags breakdown days, whose readings mix the worn and repaired states.
    """
    wear = daily_condition(health, baseline_days).selectExpr(
        "component_key", "event_day", f"greatest({', '.join(RISES)}) AS wear"
    )
    failures = breakdowns.selectExpr("*", f"{utc_day('opened_at')} AS event_day")
    next_failure = (
        "min(opened_at) OVER (PARTITION BY component_key "
        "ORDER BY event_day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    end_time = f"coalesce(next_failure, {day_start(literal(as_of))})"
    return (
        union_all([wear, failures])
        .filter(f"event_day < {literal(as_of)}")
        .groupBy("component_key", "event_day")
        .agg(*exprs("max(wear) AS wear", "min(opened_at) AS opened_at"))
        .selectExpr("*", f"{next_failure} AS next_failure")
        .filter("wear IS NOT NULL")
        .selectExpr(
            "component_key",
            "event_day",
            "wear",
            "opened_at IS NOT NULL AS broke_down",
            f"{elapsed(day_start('event_day + 1'), end_time, DAY)} AS lasted",
            "next_failure IS NOT NULL AS failed",
        )
    )


def _level_weights() -> list[str]:
    """Build SQL for per-level weights that interpolate `wear` between its two adjacent levels."""
    fractions = (
        f"(wear - {low}D) / {high - low}D" for low, high in pairwise(WEAR_LEVELS)
    )
    ramps = [
        "1D",
        *(f"greatest(0D, least(1D, {fraction}))" for fraction in fractions),
        "0D",
    ]
    return [f"({ramp} - {next_ramp})" for ramp, next_ramp in pairwise(ramps)]


def _days_within(period: tuple[float, float], start: str, stop: str) -> str:
    low, high = map(literal, period)
    return f"greatest(0D, least({stop}, {high}) - greatest({start}, {low}))"


def fit_hazard_rates(samples: DataFrame, recorded_from: date | None) -> HazardRates:
    """Estimate hazard rates as breakdowns per day at risk, in a single aggregation.

    Samples whose follow-up begins before `recorded_from`, the start of the maintenance history,
    are excluded because their next breakdown may be unrecorded. Each rate is smoothed with a prior
    of `PRIOR_DAYS` at the fleet-wide rate, so it is always defined and the data soon dominates.
    """
    cells = struct_array(
        {
            "period": str(period),
            "level": str(level),
            "failures": f"{weight} * int(failed AND lasted >= {low}D AND lasted < {literal(high)})",
            "days": f"{weight} * {_days_within((low, high), '0D', 'lasted')}",
        }
        for period, (low, high) in enumerate(PERIODS)
        for level, weight in enumerate(_level_weights())
    )
    observed = samples.filter(
        f"NOT broke_down AND event_day + 1 >= date({literal(recorded_from)})"
    )
    by_cell = observed.selectExpr(f"inline({cells})").groupBy("period", "level")
    totals = {cell[:2]: cell[2:] for cell in by_cell.sum("failures", "days").collect()}
    total_failures, total_days = map(
        math.fsum, zip((0.5, PLANNING_DAYS), *totals.values())
    )

    def smoothed_rate(period: int, level: int) -> float:
        failures, days = totals.get((period, level), (0, 0))
        return (failures + PRIOR_DAYS * total_failures / total_days) / (
            days + PRIOR_DAYS
        )

    return [
        [smoothed_rate(p, level) for level in range(len(WEAR_LEVELS))]
        for p in range(len(PERIODS))
    ]


def estimate_remaining_life(
    components: DataFrame, samples: DataFrame, rates: HazardRates, as_of: date
) -> DataFrame:
    """Add remaining-life quantiles (days from `as_of`) and one-week breakdown risk to `components`.

    The estimate uses the last reporting day's wear and is conditional on survival since then. A
    component that has since broken down, or has never reported, is treated as having zero wear.
    """
    last_day = (
        "max(struct(event_day, IF(broke_down OR failed, NULL, wear) AS wear)) AS last"
    )
    latest = samples.groupBy("component_key").agg(*exprs(last_day))
    state = components.join(latest, "component_key", "left").selectExpr(
        *components.columns,
        f"{literal(as_of)} AS as_of",
        "last.event_day AS last_reported",
        "round(coalesce(last.wear, 0D), 4) AS wear",
        f"IF(last.wear IS NULL, 0, datediff({literal(as_of)}, last.event_day) - 1) AS survived",
    )
    return _with_forecast(state, rates).drop("survived")


def backtest(
    samples: DataFrame, recorded_from: date | None, cutoff: date, as_of: date
) -> DataFrame:
    """Fit on data known at `cutoff` and count how often later breakdowns precede each quantile.

    `samples` extend to `as_of`. A sample counts only for predicted quantiles that fall before that
    date, so inclusion depends on its forecast and not its outcome. For a well-calibrated model,
    each `share` equals its `quantile`.
    """
    days_to_cutoff = f"(datediff({literal(cutoff)}, event_day) - 1)"
    training = samples.filter(f"event_day < {literal(cutoff)}").selectExpr(
        "* EXCEPT (lasted, failed)",
        f"failed AND lasted < {days_to_cutoff} AS failed",
        f"least(lasted, {days_to_cutoff}) AS lasted",
    )
    holdout = samples.filter(f"event_day >= {literal(cutoff)} AND NOT broke_down")
    rates = fit_hazard_rates(training, recorded_from)
    forecasts = struct_array(
        {"quantile": literal(q), "days": name} for name, q in QUANTILES.items()
    )
    failure_count = "count_if(failed AND lasted < days)"
    return (
        _with_forecast(holdout.selectExpr("*", "0 AS survived"), rates)
        .selectExpr("*", f"inline({forecasts})", f"wear >= {WEAR_THRESHOLD}D AS worn")
        .filter(f"days < datediff({literal(as_of)}, event_day) - 1")
        .groupBy("worn", "quantile")
        .agg(
            *exprs(
                "count(*) AS cases",
                f"{failure_count} AS broke",
                f"{failure_count} / count(*) AS share",
            )
        )
    )


def _with_forecast(state: DataFrame, rates: HazardRates) -> DataFrame:
    """Add the `QUANTILES` and risk columns, given the days `survived` since `wear` was observed."""

    def cumulative_hazard(day: str) -> str:
        exposures = (_days_within(period, "survived", day) for period in PERIODS)
        return f"({' + '.join(f'rate_{n} * {exposure}' for n, exposure in enumerate(exposures))})"

    def days_left(quantile: float) -> str:
        target_hazard = literal(-math.log(1 - quantile))
        return " + ".join(
            f"least(greatest(0D, ({target_hazard} - {cumulative_hazard(literal(period[0]))}) / rate_{n}), "
            f"{_days_within(period, 'survived', literal(math.inf))})"
            for n, period in enumerate(PERIODS)
        )

    interpolated_rates = (
        " + ".join(
            f"{literal(rate)} * {weight}"
            for rate, weight in zip(period_rates, _level_weights())
        )
        for period_rates in rates
    )
    with_rates = state.selectExpr(
        "*", *(f"{rate} AS rate_{n}" for n, rate in enumerate(interpolated_rates))
    )
    return with_rates.selectExpr(
        *state.columns,
        *(
            f"round({days_left(quantile)}, 3) AS {name}"
            for name, quantile in QUANTILES.items()
        ),
        f"round(1 - exp(-{cumulative_hazard(f'survived + {PLANNING_DAYS}')}), 4) AS risk_within_week",
    )

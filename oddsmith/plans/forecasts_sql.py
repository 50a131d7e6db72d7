"""DuckDB SQL equivalents of the forecast jobs, run against views named after the input tables."""

from numpy.polynomial import Polynomial

from oddsmith.schemas import FORECASTERS


def _format_per_member(template: str, separator: str = " + ") -> str:
    return separator.join(template.format(m=member) for member in FORECASTERS)


def _orthogonal_terms(probability_expr: str) -> list[str]:
    """Return SQL expressions for the Gram polynomials up to degree 7.

    They are orthogonal over the 15 bin midpoints, so the least-squares fit needs no linear solver.
    """
    x = Polynomial([0, 1])
    terms = [Polynomial([1]), x]
    for k in range(1, 7):
        terms.append(
            x * terms[k] - k**2 * (15**2 - k**2) / (4 * (4 * k**2 - 1)) * terms[k - 1]
        )
    centred_expr = f"15 * ({probability_expr}) - 7.5"
    return [
        " + ".join(
            f"{coef:.17e} * pow({centred_expr}, {power})"
            for power, coef in enumerate(term.coef)
            if coef
        )
        for term in terms
    ]


def calibrated(probability_expr: str) -> str:
    """Return SQL for the calibration polynomial. Requires the coefficient columns of :data:`FITTED_BLEND`."""
    return " + ".join(
        f"c{degree} * ({term})"
        for degree, term in enumerate(_orthogonal_terms(probability_expr))
    )


def utc_time(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def _auc_sql(rows: str, key: str) -> str:
    """Return SQL that computes AUC from the rank sum of the wins, using average ranks for ties."""
    return f"""
SELECT {key}, count(*) FILTER (label = 1) AS n_wins, count(*) FILTER (label = 0) AS n_losses,
       CASE WHEN split = 'train' OR count(*) > 50 THEN
           (sum(mid_rank * label) - n_wins * (n_wins + 1) / 2) / nullif(n_wins * n_losses, 0) END AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY probability)
              + (count(*) OVER (PARTITION BY {key}, probability) - 1) / 2 AS mid_rank
      FROM ({rows}) WHERE {_SETTLED})
GROUP BY {key}"""


def _reliability_sql(rows: str, key: str, values: tuple[str, ...], bins: int) -> str:
    return f"""
SELECT {key}, bin::INT AS bin, (bin + 5e-1) / {bins} AS midpoint, coalesce(n, 0) AS n_rows,
       coalesce(rate, midpoint) AS win_rate, coalesce(2.5 * sqrt(rate * (1 - rate) / n), 0.5) AS error,
       coalesce(n / everything, 0) AS share, coalesce(n / max(n) OVER (PARTITION BY {key}), 0) AS relative_share
FROM (SELECT {key}, unnest(range({bins})) AS bin FROM unnest({list(values)}) AS t({key}))
LEFT JOIN (
    SELECT {key}, floor({bins} * probability) AS bin, count(*) AS n, avg(label) AS rate,
           sum(count(*)) OVER (PARTITION BY {key}) AS everything
    FROM ({rows}) WHERE label IN (0, 1) GROUP BY 1, 2) USING ({key}, bin)"""


# Check for NaN explicitly: Parquet statistics ignore it, and DuckDB skips a range filter they appear to satisfy.
COMPLETE = _format_per_member("p_{m} BETWEEN 0 AND 1 AND NOT isnan(p_{m})", " AND ")
_SETTLED = "label IN (0, 1) AND split IN ('train', 'test')"
_LEAST, _GREATEST = (
    f"{function}({_format_per_member('p_{m}', ', ')})"
    for function in ("least", "greatest")
)
_MEAN = f"({_format_per_member('p_{m}')}) / 4"
WEIGHTED_SUM = f"CASE WHEN {_LEAST} = {_GREATEST} THEN p_a ELSE {_format_per_member('w_{m} * p_{m}')} END"

_BY_MEMBER = _format_per_member(
    "SELECT *, '{m}' AS member, p_{m} AS probability FROM game_forecasts", " UNION ALL "
)
MEMBER_FORECASTS = f"""
SELECT * FROM ({_BY_MEMBER}) WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)"""

ENSEMBLE_WEIGHTS = f"""
SELECT member, balanced_accuracy,
       coalesce(balanced_accuracy / nullif(sum(balanced_accuracy) OVER (), 0), 0.25) AS weight
FROM unnest({list(FORECASTERS)}) AS t(member)
LEFT JOIN (
    SELECT member, (avg((probability > 0.5)::INT) FILTER (label = 1)
                  + avg((probability <= 0.5)::INT) FILTER (label = 0)) / 2 AS balanced_accuracy
    FROM ({_BY_MEMBER}) WHERE split = 'train' AND {COMPLETE} GROUP BY member) USING (member)"""

_WEIGHTS = f"""SELECT {_format_per_member("max(weight) FILTER (member = '{m}') AS w_{m}", ", ")} FROM ({ENSEMBLE_WEIGHTS})"""

ENSEMBLE_BLEND = f"""
SELECT forecast_id, split, label, {WEIGHTED_SUM} AS probability, {_format_per_member("w_{m} * (p_{m} > 0.5)::INT")} AS vote_share,
       (vote_share > {_format_per_member("w_{m} * (p_{m} <= 0.5)::INT")})::INT AS prediction
FROM game_forecasts, ({_WEIGHTS}) WHERE {COMPLETE}"""

ENSEMBLE_RANGE = f"""
SELECT forecast_id, {_GREATEST} AS win_max, {_LEAST} AS win_min, {_MEAN} AS win_mean,
       greatest({_format_per_member("1 - p_{m}", ", ")}) AS loss_max, least({_format_per_member("1 - p_{m}", ", ")}) AS loss_min,
       ({_format_per_member("(1 - p_{m})")}) / 4 AS loss_mean
FROM game_forecasts WHERE {COMPLETE}"""

ENSEMBLE_EXTREME = f"""
SELECT forecast_id, CASE WHEN {_MEAN} < 45e-2 THEN 'min' WHEN {_MEAN} > 55e-2 THEN 'max' ELSE 'mean' END AS branch,
       CASE branch WHEN 'min' THEN {_LEAST} WHEN 'max' THEN {_GREATEST} ELSE {_MEAN} END AS probability,
       (probability > 0.5)::INT AS prediction
FROM game_forecasts WHERE {COMPLETE}"""

EXTREME_THRESHOLD_SWEEP = f"""
SELECT split, bottom_pct::INT AS bottom_pct, top_pct::INT AS top_pct, count(*) AS n_rows,
       count(*) FILTER (low) AS n_min, count(*) FILTER (high) AS n_max,
       avg((CASE WHEN low THEN {_LEAST} WHEN high THEN {_GREATEST} ELSE {_MEAN} END - label) ** 2) AS brier
FROM (SELECT *, {_MEAN} < bottom_pct / 100 AS low, {_MEAN} > top_pct / 100 AS high
      FROM game_forecasts, range(0, 51, 5) AS b(bottom_pct), range(50, 101, 5) AS t(top_pct)
      WHERE {_SETTLED} AND {COMPLETE})
GROUP BY ALL"""

ENSEMBLE_ABLATION = f"""
WITH subsets AS (
    SELECT {_format_per_member("{m}", " || ")} AS members, {_format_per_member("w_{m} * len({m}) AS w_{m}", ", ")}
    FROM ({_WEIGHTS}), {_format_per_member("unnest(['', '{m}']) AS with_{m}({m})", ", ")})
SELECT members, count(label) AS n_rows,
       avg((({_format_per_member("w_{m} * p_{m}")}) / ({_format_per_member("w_{m}")}) - label) ** 2) AS brier,
       avg((({_format_per_member("w_{m} * (p_{m} > 0.5)::INT")} > {_format_per_member("w_{m} * (p_{m} <= 0.5)::INT")})::INT = label)::INT)
           AS accuracy
FROM subsets LEFT JOIN game_forecasts ON split = 'test' AND {_SETTLED} AND {COMPLETE}
WHERE members <> '' GROUP BY members"""

MODEL_EVALUATION_REPORT = f"""
SELECT split, count(*) AS n_rows,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       avg((label = prediction)::INT) AS accuracy, any_value(auc) AS auc
FROM ({ENSEMBLE_BLEND}) JOIN ({_auc_sql(ENSEMBLE_BLEND, "split")}) USING (split)
WHERE {_SETTLED} GROUP BY split"""

ACCURACY = f"""
SELECT member, split, count(*) AS n_rows, avg(((probability > 0.5)::INT = label)::INT) AS accuracy
FROM ({MEMBER_FORECASTS}) WHERE {_SETTLED} GROUP BY member, split"""

CONFUSION_MATRIX = f"""
SELECT member, actual AS label, prediction,
       count(*) FILTER (label = actual AND (probability > 0.5)::INT = prediction) AS n_rows
FROM ({MEMBER_FORECASTS}), (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, prediction)
WHERE split = 'test' GROUP BY member, actual, prediction"""

ROC_AUC = _auc_sql(MEMBER_FORECASTS, "member, split")

RELIABILITY_BINS = f"""
SELECT member, bin, midpoint, n_rows, win_rate, share, error
FROM ({_reliability_sql(f"SELECT * FROM ({_BY_MEMBER}) WHERE NOT isnan(probability)", "member", FORECASTERS, 25)})"""

_PROJECTIONS = ", ".join(
    f"sum(win_rate * ({term})) / sum(({term}) ** 2) AS c{degree}"
    for degree, term in enumerate(_orthogonal_terms("midpoint"))
)

FITTED_BLEND = f"""
SELECT * FROM ({_WEIGHTS}), (SELECT {_PROJECTIONS} FROM ({_reliability_sql(ENSEMBLE_BLEND, "split", ("train",), 15)}))"""

CALIBRATION_FIT = f"""
SELECT point_no::INT AS point_no, point_no / 99 AS probability, {calibrated("point_no / 99")} AS calibrated
FROM range(100) AS t(point_no), ({FITTED_BLEND})"""

CALIBRATION_APPLY = f"""
SELECT forecast_id, game_id, team_id, issued_at, split, label, probability,
       {calibrated("probability")} AS calibrated, {calibrated("1 - probability")} AS opp_calibrated
FROM (SELECT *, {WEIGHTED_SUM} AS probability FROM game_forecasts, ({FITTED_BLEND}) WHERE {COMPLETE})"""

_VARIANTS = f"""
SELECT split || unnest(['_raw', '_calibrated']) AS variant, unnest([probability, calibrated]) AS probability, label
FROM ({CALIBRATION_APPLY})"""

CALIBRATION_REPORT = _reliability_sql(
    _VARIANTS, "variant", ("train_raw", "test_raw", "test_calibrated"), 15
)

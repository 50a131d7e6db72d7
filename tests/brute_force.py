"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

import csv
import datetime
import difflib
import json
import re
import unicodedata

import numpy as np

from oddsmith.schemas import GAME_LOG_COLUMNS, GAME_LOG_HEADERS


def extract_lines(extracts):
    for extract in extracts:
        header, *lines = (
            line.removesuffix("\r") for line in (extract["body"] or "").split("\n")
        )
        column_names = next(csv.reader([header]), [])
        for line_no, line in enumerate(lines, 2):
            try:
                fields = next(csv.reader([line], strict=True), [])
            except csv.Error:
                continue
            if line and len(fields) == len(column_names):
                raw_row = dict(zip(column_names, fields))
                values = {
                    name: _parse_field(raw_row.get(GAME_LOG_HEADERS[name], ""), dtype)
                    for name, dtype in GAME_LOG_COLUMNS.items()
                }
                yield {
                    "extract_id": extract["extract_id"],
                    "line_no": line_no,
                    **values,
                }


def _parse_field(text, dtype):
    if dtype == "string":
        return text or None
    if dtype == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
            else None
        )
    if dtype == "date":
        try:
            return (
                datetime.datetime.strptime(text, "%Y-%m-%d").date()
                if len(text) == 10
                else None
            )
        except ValueError:
            return None
    is_valid_int = (
        text.isascii()
        and text.isdigit()
        and int(text) < 2 ** (31 if dtype == "int" else 63)
    )
    return int(text) if is_valid_int else None


def json_or_none(text, expected_type):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def alias_entries(files):
    return [
        {"file_id": file["file_id"], "alias_name": alias, "code": code}
        for file in files
        for alias, code in (json_or_none(file["body"], dict) or {}).items()
        if isinstance(code, str)
    ]


def polled_games(polls):
    for poll in {
        poll["poll_id"]: poll for poll in polls if poll["status_code"] == 200
    }.values():
        for position, game in enumerate(json_or_none(poll["body"], list) or []):
            fields = {
                name: (game or {}).get(name)
                for name in ("fixture_id", "home_team", "away_team", "bookmakers")
            }
            yield {
                "poll_id": poll["poll_id"],
                "game_pos": position,
                "fetched_at": poll["fetched_at"],
                **fields,
            }


def reference_priced_games(games):
    for game in games:
        books = sorted(
            filter(None, game["bookmakers"] or []),
            key=lambda book: book["key"] != "quillbet",
        )
        markets = [
            market
            for book in books[:1]
            for market in book["markets"] or []
            if market and market["key"] == "h2h"
        ]
        if markets:
            row = {name: value for name, value in game.items() if name != "bookmakers"}
            row |= {"bookmaker": books[0]["key"], "home_odds": None, "away_odds": None}
            for outcome in filter(None, markets[0]["outcomes"] or []):
                for side in ("home", "away"):
                    if (
                        outcome["name"] is not None
                        and outcome["name"] == game[f"{side}_team"]
                    ):
                        row[f"{side}_odds"] = outcome["price"]
            yield row


def payout(odds):
    return None if not odds else odds / 100 if odds > 0 else -100 / odds


def profit_mean_and_std(odds, probability):
    """Return the expected profit and its standard deviation for a stake of 100 and a probability haircut of 0.05."""
    if not odds or probability is None:
        return None, None
    gross_return = 100 * (1 + payout(odds))
    variance = probability * (1 - probability)
    return gross_return * (probability - 0.05) - 100, (
        gross_return * variance**0.5 if variance >= 0 else None
    )


def normalise_name(name):
    deletions = {
        ord(ch): None
        for ch in name.lower()
        if unicodedata.category(ch)[0] not in "LNZ" and ch not in "\t\r\n"
    }
    return name.lower().translate(deletions).strip()


def gestalt(text, key):
    return difflib.SequenceMatcher(None, key, text, autojunk=False).ratio()


def edits(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def edit_score(text, key):
    max_len = max(len(text), len(key))
    return (max_len - edits(text, key)) / max_len


def best_keys(text, keys, score_fn, top_k, cutoff=0.6):
    scored = sorted(
        ((score_fn(text, key), key) for key in keys if text and key), reverse=True
    )
    return [(score, key) for score, key in scored[:top_k] if score >= cutoff]


class ReferenceNameResolver:
    """Reference implementation of name resolution against alias rows and the team lookup table."""

    def __init__(self, aliases, lookup):
        aliases = sorted(
            (row for row in aliases if row["code"] is not None),
            key=lambda row: row["alias_id"],
        )
        self.spelt = {row["alias_name"]: row["code"] for row in reversed(aliases)}
        self.first = {
            normalise_name(row["alias_name"]): row["code"] for row in reversed(aliases)
        }
        self.last = {normalise_name(row["alias_name"]): row["code"] for row in aliases}
        self.listed = {row["name_key"]: row["code"] for row in lookup}

    def resolve(self, name):
        """Return the team code, match tier and fuzzy match score for ``name``."""
        if name is None:
            return None, None, None
        key = normalise_name(name)
        exact = {
            "alias": self.spelt.get(name),
            "alias_key": self.first.get(key),
            "catalog": self.listed.get(key),
        }
        matches = [
            (code, tier, None) for tier, code in exact.items() if code is not None
        ]
        codes = self.last | self.listed
        matches = matches or [
            (codes[best], "fuzzy", score)
            for score, best in best_keys(name, codes, gestalt, 1)
        ]
        return matches[0] if matches else (name, "none", None)


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    pairwise_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def fit_logistic_newton(features, labels, c):
    """Fit L2-regularized logistic regression locally with damped Newton steps; return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [1 / c] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + ridge @ weights
        )
    return weights


def predict_probabilities(weights, features):
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def mean_log_loss(probabilities, labels):
    return float(
        -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    )


def calibration_curve(probabilities, labels):
    bins = np.floor(15 * np.asarray(probabilities))
    midpoints = (np.arange(15) + 0.5) / 15
    rates = [
        np.asarray(labels)[bins == n].mean() if (bins == n).any() else midpoints[n]
        for n in range(15)
    ]
    return np.polynomial.Chebyshev.fit(midpoints, rates, 7)

"""Build labelled, split and standardised training data from a game log."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from oddsmith.functions.numbers import feature_array
from oddsmith.operators.cleaning import clean_games
from oddsmith.operators.form import pregame_form
from oddsmith.operators.matchups import join_opponents
from oddsmith.operators.scaling import Scaler
from oddsmith.schemas import MATCHUP_KEY, MODEL_FEATURES
from oddsmith.workspace import materialize

# Key columns of a scored row, plus the columns needed for evaluation.
SCORED_KEY = (*MATCHUP_KEY, "split", "label")


def build_matchup_examples(game_log: DataFrame) -> DataFrame:
    """Return one row per matchup with its ``season``, 49 unscaled ``features``, ``label`` and ``spread``.

    Both labels come from the game itself; neither team's features do, which avoids target leakage.
    """
    return build_examples_from_sides(labelled_form(clean_games(game_log)))


def labelled_form(games: DataFrame) -> DataFrame:
    """Compute pre-game form from cleaned games, with each game's point margin as the ``spread`` label."""
    return pregame_form(games, ["plus_minus as spread"])


def build_examples_from_sides(sides: DataFrame) -> DataFrame:
    """Build the same examples as :func:`build_matchup_examples` from the output of :func:`labelled_form`."""
    features = f"{feature_array(MODEL_FEATURES)} as features"
    return join_opponents(sides).selectExpr(
        *MATCHUP_KEY, "season", "win as label", "spread", features
    )


@dataclass(frozen=True)
class TrainingSet:
    """Unscaled, split ``examples``, their standardised ``rows``, and the ``scaler`` fitted on the train split only."""

    examples: DataFrame
    rows: DataFrame
    scaler: Scaler
    is_empty: bool = False

    @classmethod
    def standardise(cls, examples: DataFrame) -> "TrainingSet":
        """Standardise materialized examples with a ``split`` column. Return an empty set if there are no train rows."""
        scaler = Scaler.fit(examples, MODEL_FEATURES)
        if scaler is None:
            return cls(
                examples,
                examples.filter("false"),
                Scaler.neutral(MODEL_FEATURES),
                is_empty=True,
            )
        return cls(examples, scaler.apply(examples), scaler)

    def stored(self) -> "TrainingSet":
        """Return a copy with the scaled rows materialized, for models that scan them repeatedly."""
        return replace(self, rows=materialize(self.rows))

    def with_shared_moments(self) -> "TrainingSet":
        """Return a copy in which team and opponent features share a mean and scale. Requires a game-level split.

        Both sides then have the same train values, so their moments differ only by floating-point summation order.
        Removing that noise makes the values in a game's mirrored rows bit-identical, so compression deduplicates them.
        """
        names = self.scaler.names
        means = self.scaler.means
        scales = self.scaler.scales
        team_indices = [names.index(name.removeprefix("opp_")) for name in names]
        scaler = Scaler(
            names, [means[i] for i in team_indices], [scales[i] for i in team_indices]
        )
        return (
            self
            if self.is_empty
            else replace(self, rows=scaler.apply(self.examples), scaler=scaler)
        )

    def has_both_labels(self) -> bool:
        """Return whether the train split contains both a win and a loss."""
        return self.train.select("label").distinct().count() == 2

    @property
    def train(self) -> DataFrame:
        """The scaled rows of the train split."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The scaled rows of the test split."""
        return self.rows.filter("split = 'test'")

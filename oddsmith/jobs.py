"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from oddsmith.plans import (
    backfill,
    betting,
    daily,
    explanations,
    features,
    forecasts,
    history,
    models,
    names,
    odds,
    pipelines,
    replay,
    serving,
    training,
)
from oddsmith.streaming import bets as bet_streams
from oddsmith.streaming import daily as daily_stream
from oddsmith.streaming import forecasts as forecast_streams
from oddsmith.streaming import form as form_streams
from oddsmith.streaming import games as game_streams
from oddsmith.streaming import intake as file_streams
from oddsmith.streaming import odds as odds_streams

_MODULES = (
    daily,
    serving,
    history,
    backfill,
    features,
    names,
    odds,
    training,
    models,
    explanations,
    pipelines,
    forecasts,
    betting,
    replay,
    daily_stream,
    file_streams,
    form_streams,
    game_streams,
    odds_streams,
    bet_streams,
    forecast_streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all game and odds jobs, keyed by name."""
    return discover_jobs(_MODULES)


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that return a DataFrame and require only ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not func.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )

"""Registry of predefined queries by name, used by the CLI."""

import inspect

from reelkin.plans import (
    audience,
    evaluation,
    factors,
    loading,
    predictions,
    preparation,
    similarities,
    streams,
    weights,
)

_MODULES = (
    loading,
    preparation,
    similarities,
    weights,
    predictions,
    evaluation,
    factors,
    audience,
    streams,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

"""Registry of all queries by name, used by the CLI."""

import inspect

from chartloom.queries import (
    dashboard,
    estimates,
    feed,
    loading,
    marts,
    models,
    quality,
    search,
    streams,
    trends,
)

_MODULES = (
    loading,
    search,
    marts,
    feed,
    dashboard,
    trends,
    quality,
    streams,
    estimates,
    models,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

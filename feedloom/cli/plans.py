"""Commands that list and run the built-in analyses."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from feedloom import plans
from feedloom.cli.options import Invocation, command, option


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``feedloom.plans`` with the signature ``(spark, data_dir)``, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


@command()
def list_plans(_: Invocation) -> None:
    """Print the name and summary of every built-in analysis."""
    for name, function in discover_plans().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


@command(
    option(
        "name", "a name from list-plans", choices=list(discover_plans()), metavar="NAME"
    ),
    option("data_dir", "a folder of Parquet tables"),
)
def plan(run: Invocation) -> DataFrame:
    """Run a built-in analysis on a directory of tables."""
    return discover_plans()[run.options.name](run.spark, run.options.data_dir)

"""Look up jobs and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans.staging",
    "plans.customers",
    "plans.reports",
    "plans.quality",
    "plans.governance",
    "plans.incremental",
    "plans.sketches",
    "plans.predictions",
    "streaming",
)


def jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the public functions of each package's ``jobs`` module, in definition order."""
    modules = (import_module(f"ordermill.{package}.jobs") for package in packages)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the DuckDB query from each ``.sql`` file in the package, keyed by file stem.

    The queries are written for clarity, not for scale, and reference the input tables by name.
    An ``{{other}}`` placeholder expands to the query in ``other.sql``.
    """
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    templates = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def render(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{render(match[1])})", templates[name]
        )

    return {name: render(name) for name in templates}

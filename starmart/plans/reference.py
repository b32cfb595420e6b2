"""Reference SQL for the ready-made jobs, for checking them against another engine.

``sql/retail_layers.sql`` states the bronze-to-analytics layers as common
table expressions over views named after the raw tables; each other file in
``sql/`` is the final SELECT of one job over those layers.  The text is
written for DuckDB and is used only by tests.
"""

from __future__ import annotations

from importlib import resources

_LAYERS = "retail_layers"


def _read(name: str) -> str:
    return resources.files("starmart.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("starmart.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != _LAYERS)


def reference_sql(name: str) -> str:
    """The full statement for job ``name``: the layer definitions, then its SELECT."""
    return "WITH\n" + _read(_LAYERS).strip() + "\n" + _read(name).strip() + "\n"

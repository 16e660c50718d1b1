"""DuckDB SQL stating what each report returns, one file per report,
written over the raw feeds registered as views under their own names.
The test suite runs each file against the same tables and compares."""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))

"""Plain-SQL statements of what some jobs return, for checking them against
another SQL engine (DuckDB) over the same tables registered under their names.

Each statement lives in ``sql/<job>.sql`` beside the job's code.  ``{name}``
placeholders pull in shared fragments from the same folder.
"""

from __future__ import annotations

from importlib import resources

# Shared fragments, expanded in this order (later ones may use earlier ones).
_FRAGMENTS = (
    "flights_pair", "taxi_pair", "subway_2020", "mode_cases", "mode_days", "cases_indicator", "cases_parsed", "taxi_days", "fhv_days", "flight_days", "turnstile_deltas",
)


def _read(name: str) -> str:
    return resources.files("citypulse.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    text = _read(name)
    for frag in _FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            body = "\n".join(line for line in _read(f"{frag}_view").splitlines() if not line.startswith("--"))
            text = text.replace(token, body)
    return text


def available() -> list[str]:
    files = resources.files("citypulse.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.endswith("_view.sql"))

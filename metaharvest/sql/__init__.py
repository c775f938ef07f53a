"""DuckDB statements of what some jobs return, used to test the Spark jobs.

Each ``<name>.sql`` file states one result over the input tables registered
as views under their own names. Some statements build on shared steps
(``good_calls``, ``listing`` and other results); :func:`duckdb_statement`
inlines those as common table expressions so every statement stands alone.
"""

from __future__ import annotations

from importlib import resources

# Shared steps each statement builds on, in dependency order.
STEPS = {
    "listing": ["good_calls"],
    "isolate_portal_failures": ["good_calls", "listing"],
    "portal_failures": ["good_calls", "listing", "isolate_portal_failures"],
    "portal_harvest_summary": ["good_calls", "listing", "isolate_portal_failures"],
    "kept_records": ["good_calls", "listing", "isolate_portal_failures"],
    "latest_dataset_versions": ["good_calls"],
    "list_dataset_names": ["good_calls", "listing"],
    "dataset_changes_between_runs": ["good_calls", "listing"],
    "overwrite_table_with_limit": ["load_delimited"],
    "delimited_table_roundtrip": ["load_delimited"],
    "stream_hourly_call_counts": ["good_calls"],
    "portal_availability": [
        "good_calls", "listing", "isolate_portal_failures", "portal_harvest_summary", "portal_failures",
    ],
}

# Jobs whose result equals another job's, stated by that job's statement.
SAME_AS = {
    "stream_portal_failures": "portal_failures",
}


def _text(name: str) -> str:
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of the statements shipped with the package (including aliases)."""
    files = {p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    return sorted(files | set(SAME_AS))


def duckdb_statement(name: str) -> str:
    """A self-contained DuckDB statement for ``name``."""
    name = SAME_AS.get(name, name)
    main = _text(name)
    steps = [f"{step} AS ({_text(step)})" for step in STEPS.get(name, [])]
    if not steps:
        return main
    if main[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(steps) + ",\n" + main[5:]
    return "WITH " + ",\n".join(steps) + "\n" + main

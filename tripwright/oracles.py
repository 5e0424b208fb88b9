"""DuckDB SQL that states what many jobs return, written independently of the Spark code.

``plans/sql/layers.sql`` rebuilds Bronze, staging, Silver, zones, dimensions and the fact as
DuckDB common table expressions over the landed tables (registered as views ``trip_files``,
``zone_csv_lines`` and ``trip_codes``); each ``plans/sql/<job>.sql`` is the final SELECT of one job.
Jobs whose stored result must equal a full build (incremental merges, the ``ignore`` upsert) share
that build's SQL.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result must equal another job's result.
SAME_RESULT_AS = {
    "silver_trips_incremental_merge": "silver_trips_full_build",
    "rejected_trips_incremental_merge": "rejected_trips_full_build",
    "fact_trips_incremental_merge": "fact_trips_full_build",
    "keyed_upsert": "silver_trips_full_build",
    "warehouse_build_from_scratch": "data_test_suite",
}


def _sql_files() -> dict[str, str]:
    folder = resources.files("tripwright.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def oracle_layers() -> str:
    """The shared DuckDB common table expressions (Bronze to the fact)."""
    return _sql_files()["layers"]


def oracle_queries() -> dict[str, str]:
    """Job name to a complete DuckDB statement."""
    files = _sql_files()
    layers = files.pop("layers")
    out = {name: f"{layers}\n{body}" for name, body in files.items()}
    for name, same in SAME_RESULT_AS.items():
        out[name] = out[same]
    return out

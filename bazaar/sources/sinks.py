"""Sinks: snapshot versions and JSON exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from bazaar.sources.tables import Tables, load_tables
from bazaar.sources.versions import VERSIONS, publish, stored_files, write_table

#: Present in a folder with at least one version.
COMPLETE_MARKER = VERSIONS
#: Tables written at the same time, so that small ones don't wait for each other.
WRITERS = 4


def write_snapshot(t: Tables, path: str, include_log: bool = False, whole: bool = True) -> str:
    """Publish `t` as the next version in the folder `path`, which `load_tables` then opens.

    With `whole`, every table is copied to `path`. Otherwise only changed tables are
    written, and the version refers to the others where they are stored. Files of earlier versions stay
    as they are. `include_log` adds the request log.
    """
    path = path.rstrip("/")

    def place(name: str) -> tuple[str, ...]:
        table = getattr(t, name)
        return stored_files(table) if name in t.stored and not whole else write_table(table, path, name)

    names = [name for name, _ in t.items() if include_log or name != "request_log"]
    with ThreadPoolExecutor(WRITERS) as pool:
        files = dict(zip(names, pool.map(place, names)))
    publish(t.app_users.sparkSession, path, files)
    return path


def reload_snapshot(t: Tables, path: str) -> Tables:
    """Read a written version back, keeping the original request log."""
    fresh = load_tables(t.app_users.sparkSession, path, with_log=False)
    return fresh.with_tables(request_log=t.request_log)


def export_json(df: DataFrame, path: str) -> None:
    """Nested results as JSON lines, with null fields kept, into a new folder."""
    df.write.option("ignoreNullFields", "false").json(path)

"""DuckDB SQL stating what some jobs return, over the raw tables registered as
views under their own names.  Used to test the Spark jobs; each file is one
query, named after the job it describes.  A file that starts with
``WITH /*cases*/`` continues the shared definitions of ``_case_table.sql``
(the three feeds' case rows and the case table they leave)."""

from __future__ import annotations

from importlib import resources


SHARED_MARK = "WITH /*cases*/"


def names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(p.name[:-4] for p in files if p.name.endswith(".sql") and not p.name.startswith("_"))


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def text(name: str) -> str:
    """The query of ``name``, with the shared case definitions spliced in where marked."""
    body = _read(name)
    if SHARED_MARK not in body:
        return body
    return body.replace(SHARED_MARK, "WITH " + _read("_case_table").strip(), 1)

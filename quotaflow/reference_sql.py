"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file lies beside the operator module that implements the
query and reads the input tables as views named after them. The tests run
the SQL and the Spark job on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE / "operators", _HERE / "sources")


def load(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def load_all() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out

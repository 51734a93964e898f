"""Reference SQL of the named queries, for checking them on another engine.

Each query that plain SQL can state has a ``sql/<query>.sql`` file written for
DuckDB over the tables registered as views under their names. Files starting
with ``_`` are shared fragments, spliced in by name. Queries whose result
depends on training, approximation or JSON text formatting have no file and
are checked by properties instead.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_FRAGMENTS = {
    "catalog_year": "_catalog_year",
    "merged": "_merged",
    "similar": "_similar",
    "current": "_current",
    "cleaned_log": "_cleaned_log",
    "split": "_split",
    "fixed_score": "_fixed_score",
    "store_entries": "_store_entries",
    "checked_events": "_checked_events",
}


def _read(name: str) -> str:
    text = resources.files("ratinglens.plans").joinpath("sql", f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _expand(text: str) -> str:
    for _ in range(4):
        for key, fragment in _FRAGMENTS.items():
            token = "{" + key + "}"
            if token in text:
                text = text.replace(token, _read(fragment))
        for bins in (10, 20):
            token = "{hist" + str(bins) + "}"
            if token in text:
                text = text.replace(token, _read("_hist").replace("{bins}", str(bins)))
    return text


@cache
def reference_sql() -> dict[str, str]:
    """``query name -> DuckDB SQL`` for every query with a reference file."""
    folder = resources.files("ratinglens.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir()
                   if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {name: _expand(_read(name)) for name in names}

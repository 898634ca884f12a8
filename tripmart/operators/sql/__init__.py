"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the Spark jobs.

Each file holds one statement over views named after the source tables (taxi_trips,
taxi_zones, ...). Its first line, '-- needs: a, b', names the shared common table expressions
in ctes/ that it reads; reference_sql() puts them in front in dependency order.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_CTE_DIR = _HERE / "ctes"


def _read(path: Path) -> tuple[list[str], str]:
    text = path.read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- needs:"):
        raise ValueError(f"{path.name} must start with a '-- needs:' line")
    needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return needs, rest.strip()


def _ordered_ctes(needs: list[str], seen: list[str]) -> None:
    for name in needs:
        if name in seen:
            continue
        deps, _ = _read(_CTE_DIR / f"{name}.sql")
        _ordered_ctes(deps, seen)
        seen.append(name)


@cache
def reference_sql(name: str) -> str:
    """The complete statement for a report, with its common table expressions in front."""
    return with_fragments(*_read(_HERE / f"{name}.sql"))


def with_fragments(needs: list[str], body: str) -> str:
    """A statement with the shared common table expressions that it needs in front."""
    ctes: list[str] = []
    _ordered_ctes(needs, ctes)
    if not ctes:
        return body
    parts = [f"{c} AS (\n{_read(_CTE_DIR / f'{c}.sql')[1]}\n)" for c in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Reference SQL of the models and reports, for checking the DataFrame jobs.

Each ``sql/<name>.sql`` file computes one model or report in the plain
join-then-group form over tables named as the raw tables. A first comment line
``-- uses: a, b`` names the models it reads. Those with SQL of their own are inlined
by :func:`reference_sql` as common table expressions; the others, the finished marts,
are read as tables (:func:`models_read`). The tests run the text on DuckDB.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


@cache
def _text(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text()


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _uses(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [u.strip() for u in m.group(1).split(",")] if m else []


def models_read(name: str) -> set[str]:
    """Models that the SQL of ``name`` expects as tables beside the raw ones."""
    inlined = [name, *_ordered_dependencies(name, [])]
    return {used for n in inlined for used in _uses(n)} - set(available())


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(name):
        if dep not in seen and dep in available():
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def available() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))


def reference_sql(name: str) -> str:
    """SQL text for ``name``, with the models that have SQL inlined."""
    deps = _ordered_dependencies(name, [])
    main = _body(name)
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if re.match(r"(?is)^with\s", main):
        return f"WITH {ctes},\n{main[4:].lstrip()}"
    return f"WITH {ctes}\n{main}"

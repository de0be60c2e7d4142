"""Reference SQL that states what each query returns, for checking the Spark jobs.

Each ``NAME.sql`` file is plain SQL over tables named as the inputs are
(``title_basics_raw``, ``posts_train``, ...). Catalogue questions refer to
the curated tables (``title_basics``, ...); :func:`reference_sql` prefixes
them with the curation SQL so that the statement runs on the raw dumps alone.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

CURATED_TABLES = (
    "title_basics",
    "title_ratings",
    "title_crew",
    "name_basics",
    "title_akas",
    "title_principals",
)


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


_INCLUDE = re.compile(r"\{\{(\w+)(?::(\w+))?\}\}")


def _expand(body: str) -> str:
    """Inline ``{{other}}`` (or ``{{other:split}}``, with that split instead of 'train')."""

    def include(m: re.Match) -> str:
        text = _expand(load(m.group(1)))
        if m.group(2):
            text = text.replace("'train'", f"'{m.group(2)}'")
        return text

    return _INCLUDE.sub(include, body)


def reference_sql(name: str) -> str:
    """Complete SQL for ``name`` over the raw input tables."""
    body = _expand(load(name))
    if name.startswith("curate_"):
        return body
    if not re.search(r"\b(" + "|".join(CURATED_TABLES) + r")\b", body):
        return body
    ctes = ",\n".join(f"{t} AS (\n{load('curate_' + t)}\n)" for t in CURATED_TABLES)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"

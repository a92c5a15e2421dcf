"""Reference SQL (DuckDB dialect) stating what each exact query returns.

Each ``<query>.sql`` file is written against views named like the tables.
Shared pieces live in ``_<fragment>.sql`` files and are spliced in where a
query says ``/*FRAGMENT*/``.  ``{{lower:X}}`` expands to a lower-casing of X
that follows Unicode default casing as the JVM does (dotted capital I keeps
its dot, a word-final capital sigma becomes final sigma), and ``{{norm:X}}``
to the word normalisation: the ordered deletions, then that lower-casing.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
# Same ordered deletions as buzzlens.functions.text.WORD_DELETIONS.
_DELETIONS = ["@", "#", ",", "''", ".", "?", "!", "-", "+", ":", "'s", "’s"]


def _lower(expr: str) -> str:
    sigma = f"regexp_replace({expr}, '(\\p{{L}})Σ(\\P{{L}}|$)', '\\1ς\\2', 'g')"
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"


def _norm(expr: str) -> str:
    out = expr
    for item in _DELETIONS:
        out = f"replace({out}, '{item.replace(chr(39), chr(39) * 2)}', '')"
    return _lower(out)


def _expand(text: str) -> str:
    def fragment(m: re.Match) -> str:
        return "(" + _expand((_HERE / f"_{m.group(1).lower()}.sql").read_text()) + ")"

    text = re.sub(r"/\*([A-Z_]+)\*/", fragment, text)
    text = re.sub(r"\{\{lower:([^}]+)\}\}", lambda m: _lower(m.group(1)), text)
    return re.sub(r"\{\{norm:([^}]+)\}\}", lambda m: _norm(m.group(1)), text)


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    """The reference SQL of one query, fragments expanded."""
    return _expand((_HERE / f"{name}.sql").read_text())

"""Reference SQL kept beside the jobs it checks (DuckDB dialect, tables as views).

A file may include another one's relation with a ``{name}`` placeholder, which
is replaced by the text of ``name.sql`` in the same folder.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS = Path(__file__).parent / "plans"
_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def load_sql(name: str) -> str:
    """The SQL text of ``plans/<name>.sql`` with included relations expanded."""
    text = _strip_comments((_PLANS / f"{name}.sql").read_text())
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _PLANS.glob("*.sql"))

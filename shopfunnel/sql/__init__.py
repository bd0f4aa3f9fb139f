"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the plans.

Each file is one SELECT over views named after the input tables (``site_events``,
``focus_rules``, ``period_requests``). The token ``__WS__`` stands for a quoted literal of
the Unicode white-space characters (``functions.text.WHITESPACE``), which ``trim(x, chars)``
strips from both ends. ``__SQL:name__`` includes another file's statement as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

from ..functions.text import WHITESPACE


def _ws_literal() -> str:
    return "'" + WHITESPACE.replace("'", "''") + "'"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for token in re.findall(r"__SQL:([a-z_]+)__", text):
        body = "\n".join(l for l in reference_sql(token).splitlines() if not l.startswith("--"))
        text = text.replace(f"__SQL:{token}__", f"(\n{body}\n)")
    return text.replace("__WS__", _ws_literal())

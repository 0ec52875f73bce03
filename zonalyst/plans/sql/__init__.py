"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each ``<name>.sql`` file is one SELECT over the input tables registered as
views under their names. A file may embed another as a sub-query with
``{{other_name}}``, so shared steps (the cleaned daily rows, the monthly and
annual statistics) are written once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The complete SQL text of ``name``, with embedded steps inlined."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)

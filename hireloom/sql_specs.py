"""Reference SQL that specifies the expected result of each query.

The statements use the DuckDB dialect and live in a `sql` folder next to the code they describe. They
are written for clarity, not for scale; the tests compare each query against its reference SQL.
"""

import re
from pathlib import Path

PACKAGE = Path(__file__).parent


def load_specs(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements keyed by file stem, inlining each `${name}` reference as a subquery."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (PACKAGE, *extra_folders)
        for path in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}

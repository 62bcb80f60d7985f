"""Load the DuckDB reference queries stored in ``.sql`` files next to the jobs.

The queries favor clarity over scalability, and the tests compare each job's output with its
reference query. A ``{{name}}`` placeholder expands to the contents of ``name.sql``.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return the expanded SQL statements in the package and ``extra_dirs``, keyed by file stem."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand_includes(match[1]), templates[name]
        )

    return {name: expand_includes(name) for name in templates}

"""Reference SQL for each job's result, used as documentation and to cross-check the job with DuckDB.

The statements are in the ``sql`` directories next to the jobs. They read the export's tables as views of the
same name, may reference one another by file name, and are not optimized for performance.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def statement_names() -> set[str]:
    return set(_texts())


def _resolve_dependencies(name: str) -> list[str]:
    inputs = [
        table
        for table in re.findall(r"\b(?:from|join)\s+(\w+)", _texts()[name])
        if table in _texts()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dependency
                    for table in inputs
                    for dependency in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Return the named statement as a single query, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"with {ctes}\nselect * from {name}"

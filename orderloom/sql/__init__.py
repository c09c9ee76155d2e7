"""Reference SQL queries for the jobs, in DuckDB's dialect.

Each job's query is stored next to its code as `<job>.sql`. It reads the input tables by name, as
well as the shared relations defined in this folder. Tests validate each job against its query.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# In dependency order: each relation may reference the ones before it.
SHARED_RELATIONS = (
    "english_products",
    "dated_orders",
    "priced_items",
    "scored_reviews",
    "landed_reviews",
    "merged_reviews",
    "decoded_events",
    "served_rows",
    "streamed_rows",
)


def find_sql_jobs() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _SQL_DIR.parent.rglob("*.sql")
        if path.parent != _SQL_DIR
    }


def build_statement(job: str) -> str:
    """Build the complete SQL statement for a job."""
    return with_shared_relations(_render_template(job))


def with_shared_relations(query: str) -> str:
    """Prepend CTEs for the shared relations that the query depends on."""
    ctes: list[str] = []
    for name in reversed(SHARED_RELATIONS):
        if re.search(rf"\b{name}\b", "\n".join([query, *ctes])):
            ctes.insert(
                0, f"{name} AS (\n{(_SQL_DIR / f'{name}.sql').read_text('utf-8')})"
            )
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"


def _render_template(job: str) -> str:
    """Read a job's SQL file, recursively replacing each `{{name}}` with that file's contents."""
    template = find_sql_jobs().get(job, _SQL_DIR / f"{job}.sql").read_text("utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _render_template(match[1]), template)

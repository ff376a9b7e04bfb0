"""DuckDB SQL reference implementations of the exact (non-approximate) plans, over views named after the input tables.

These queries prioritize clarity over performance and run only in tests. `${name}` is a placeholder for another
query in this directory or in `shared/`. Shared queries named `..._of_merchants` read a `merchants` relation
defined by the calling query, in which the `ds` column identifies the dataset.
"""

from importlib.resources import files
from string import Template

SQL_DIR = files(__name__)


def list_sql_plans() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return a plan's SQL with all placeholders recursively expanded."""
    template_dir = SQL_DIR if name in list_sql_plans() else SQL_DIR / "shared"
    template = Template((template_dir / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: render_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )

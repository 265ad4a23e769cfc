"""DuckDB reference SQL for the parts of the corpus queries that SQL can express. Executed only by tests."""

from pathlib import Path


def _read_sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


# Reference queries that return the full result.
PAGE_RECORDS = _read_sql("page_records")
EXACT_DUPLICATES = _read_sql("exact_copies")

# Reference queries that return only the algorithm-independent columns.
BASE_LICENSE_POSITIONS = _read_sql("base_license_places")
SOURCE_TARGETS = _read_sql("source_targets")

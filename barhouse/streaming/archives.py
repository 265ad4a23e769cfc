"""Incremental cleaning of archives as new lines arrive.

Between micro-batches, a state table stores one row per archive: its header, read offset and each
column's last non-null value. Keyed streaming state would send all new lines of a series through one
task. Using a table lets each micro-batch use the same chunked forward fill as a complete file.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.concurrency import run_concurrently
from barhouse.operators.archives import get_valid_rows, clean_rows, parse_lines
from barhouse.operators.frames import union_all
from barhouse.operators.lookup import Lookup
from barhouse.plans.loading import inspect_archives
from barhouse.schemas import ARCHIVE_ROW, BAR_FIELDS
from barhouse.scratch import materialize, materialize_with_metrics
from barhouse.sources.layout import Layout, Partitioning
from barhouse.sources.warehouse import Warehouse
from barhouse.streaming.arrivals import Progress, for_each_batch

CLEANED_ROWS = Layout(
    "cleaned_rows", {**ARCHIVE_ROW, "arrival_id": "bigint"}, Partitioning("arrival_id")
)
FILL_STATE = Layout(
    "fill_state", {**ARCHIVE_ROW, "header_line_no": "bigint", "header": "string"}
)


def start_fill(
    lines: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Append cleaned rows to ``cleaned_rows``. Each series' lines must arrive in order, header first."""
    return for_each_batch(lines, progress, partial(fill_arrival, warehouse))


def fill_arrival(warehouse: Warehouse, lines: DataFrame, arrival_id: int) -> None:
    """Process one micro-batch for ``start_fill``.

    The state is committed last. A replay before the commit overwrites the batch's own partition, and
    a replay after it finds no new lines.
    """
    output_table = warehouse.open(CLEANED_ROWS)
    state_table = warehouse.open(FILL_STATE)
    state = state_table.read()
    offsets = Lookup(state.selectExpr("series", "line_no AS read_through"))
    new_lines, metrics = materialize_with_metrics(
        offsets.join(lines, "left_anti", F.expr("line_no <= read_through")),
        lines=F.count("*"),
    )
    if not metrics["lines"]:
        return

    stored_headers = state.selectExpr(
        "series", "header_line_no AS line_no", "header AS line"
    )
    headers, ordering = inspect_archives(union_all([stored_headers, new_lines]))
    # Seed each series' forward fill with its state row. That row has no field count, so cleaning drops it.
    seeded_rows = materialize(
        union_all(
            [
                state.select(*ARCHIVE_ROW),
                get_valid_rows(parse_lines(new_lines, headers)),
            ]
        )
    )
    cleaned_rows = clean_rows(seeded_rows, ordering=ordering).select(
        *ARCHIVE_ROW, F.lit(arrival_id).alias("arrival_id")
    )

    last_values = [
        F.max_by(name, F.when(F.isnotnull(name), F.col("line_no"))).alias(name)
        for name in BAR_FIELDS
    ]
    processed_rows = union_all([seeded_rows, new_lines.select("series", "line_no")])
    new_state = processed_rows.groupBy("series").agg(
        F.max("line_no").alias("line_no"), *last_values
    )
    with state_table.change() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda: output_table.replace(cleaned_rows, [str(arrival_id)]),
            lambda: transaction.add(
                headers.join(new_state).select(*FILL_STATE.columns)
            ),
        )
        transaction.clear(state_table.partitions())

"""Parse raw responses from the live price API into quotes and bars.

A payload is one response: (payload_id, received_at, status, body). A valid body maps series names to
quote fields, as in ``{"coin": {"usd": 2.5, "usd_24h_high": 2.6, "usd_24h_low": 2.4, "usd_24h_vol": 910}}``.
A malformed body never fails a job; anything that yields no quote gets a rejection reason instead.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions import strict_json
from barhouse.functions.numbers import parse_decimal
from barhouse.functions.prices import percent
from barhouse.functions.times import DAY, epoch_micros, in_time_range
from barhouse.operators.frames import any_null, with_column_no_pushdown, union_all
from barhouse.operators.lookup import Lookup
from barhouse.operators.ordering import Ordering, order_by_time
from barhouse.schemas import BAR, PRICE, VOLUME
from barhouse.scratch import materialize_with_metrics

MIN_HTTP_ERROR_STATUS = 400

# Maps each quote field to its JSON key in the price API response and its data type.
QUOTE_FIELDS = {
    "price": ("{currency}", PRICE),
    "high": ("{currency}_24h_high", PRICE),
    "low": ("{currency}_24h_low", PRICE),
    "volume": ("{currency}_24h_vol", VOLUME),
}

AVAILABILITY_TARGET = Fraction(999, 1000)


def is_successful_response() -> Column:
    """Check whether a request got a response that is not an HTTP error. A timeout leaves the status null."""
    return F.expr(f"coalesce(status < {MIN_HTTP_ERROR_STATUS}, false)")


def parse_payloads(payloads: DataFrame, currency: str = "usd") -> DataFrame:
    """Parse each body into one row per entry, or one row with a null series if the whole payload is invalid.

    ``reason`` is null for a valid quote. A JSON null is a valid field value, but a missing key is rejected.
    Parsing is stateless, so this works on streams; duplicate payloads are not removed.
    """
    json_keys = {
        name: key.format(currency=currency) for name, (key, _) in QUOTE_FIELDS.items()
    }
    raw_cols = {name: f"given_{name}" for name in QUOTE_FIELDS}
    document = F.col("document")
    payload_error = (
        F.when(~is_successful_response(), "http_error")
        .when(document.isNull(), "not_json_object")
        .when(F.size(document) == 0, "no_instrument")
    )
    entries = (
        payloads.withColumn(
            "parsed",
            strict_json.parse_body(F.when(is_successful_response(), F.col("body"))),
        )
        .withColumn("document", strict_json.get_root_object(F.col("parsed")))
        .withColumn("payload_fault", payload_error)
        .select(
            "payload_id",
            "received_at",
            "status",
            "payload_fault",
            F.inline_outer(strict_json.object_entries(document)),
        )
        .withColumn(
            "record", strict_json.parse_fields(F.col("value"), json_keys.values())
        )
        .withColumns(
            {
                raw_cols[name]: strict_json.get_field(F.col("record"), key)
                for name, key in json_keys.items()
            }
        )
        .withColumns(
            {
                name: strict_json.number_text(F.col(raw_cols[name]))
                for name in QUOTE_FIELDS
            }
        )
        .withColumns(
            {
                name: parse_decimal(F.col(name), data_type)
                for name, (_, data_type) in QUOTE_FIELDS.items()
            }
        )
    )
    has_invalid_value = reduce(
        or_,
        (
            F.isnull(name) & (F.col(raw_cols[name]) != strict_json.NULL)
            for name in QUOTE_FIELDS
        ),
    )
    entry_error = F.when(any_null(raw_cols.values()), "missing_key").when(
        has_invalid_value, "bad_value"
    )
    series = strict_json.string_value(F.col("key")).alias("series")
    return with_column_no_pushdown(
        entries, "reason", F.coalesce("payload_fault", entry_error)
    ).select("payload_id", series, "received_at", "status", *QUOTE_FIELDS, "reason")


def get_valid_quotes(entries: DataFrame) -> DataFrame:
    """Return the parsed entries that are valid quotes."""
    return entries.filter("reason IS NULL").select(
        "payload_id", "series", "received_at", *QUOTE_FIELDS
    )


def get_rejected_payloads(entries: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per fully or partially rejected payload, with its body and its ``rejects``.

    The body is stored once rather than once per entry, and its size bounds the length of the list.
    """
    grouped_rejects = entries.filter("reason IS NOT NULL").groupBy("payload_id")
    rejects = grouped_rejects.agg(
        F.sort_array(F.collect_set(F.struct("series", "reason"))).alias("rejects")
    )
    return Lookup(rejects, ["payload_id"]).join(payloads).distinct()


def parse_quotes(payloads: DataFrame, currency: str = "usd") -> DataFrame:
    """Deduplicate a batch of payloads and return its valid quotes."""
    return get_valid_quotes(parse_payloads(payloads.distinct(), currency))


def get_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null price, dropping the 24-hour fields."""
    return _filter_not_null(quotes, "price").select(
        "payload_id", "series", "received_at", "price"
    )


def _filter_not_null(quotes: DataFrame, column: str) -> DataFrame:
    return with_column_no_pushdown(quotes, column, F.col(column)).filter(
        F.isnotnull(column)
    )


def quotes_to_bars(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a bar timestamped at its fetch time.

    High, low and volume are trailing 24-hour values, and the volume is in the quote's currency.
    They are stored unchanged, so multiple quotes on one day overstate that day's volume.
    """
    spot_price = F.col("price")
    columns = {
        "ts": F.col("received_at"),
        "open": spot_price,
        "close": spot_price,
        "weighted_price": spot_price,
    }
    return quotes.withColumns(columns).select("payload_id", *BAR)


def volume_overcount(quotes: DataFrame) -> DataFrame:
    """Compare each day's summed quote volume with the 24-hour volume of its last quote."""
    daily_groups = _filter_not_null(quotes, "volume").groupBy(
        "series", F.to_date("received_at").alias("trade_date")
    )
    return daily_groups.agg(
        F.count("*").alias("quotes"),
        F.sum("volume").alias("summed_volume"),
        F.max_by("volume", F.struct("received_at", "payload_id")).alias("last_volume"),
    ).withColumn(
        "overcount_factor",
        F.expr("try_divide(double(summed_volume), double(last_volume))"),
    )


def combine_sources(cleaned: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union cleaned archive rows and live quotes into one bar history with lineage columns."""
    archive = cleaned.selectExpr("'archive' AS source", "line_no AS source_ref", *BAR)
    live = quotes_to_bars(quotes).selectExpr(
        "'live' AS source", "payload_id AS source_ref", *BAR
    )
    return union_all([archive, live])


def feed_availability(
    payloads: DataFrame, target: Fraction = AVAILABILITY_TARGET
) -> DataFrame:
    """Report, per date, the percentage of requests that returned a valid quote and the longest run of failures."""
    request_date = F.to_date("received_at").alias("request_date")
    ordering = Ordering(
        payloads.select("*", request_date),
        ["received_at", "payload_id"],
        ["request_date"],
    )
    entries_by_request = parse_payloads(payloads).groupBy(request_date, *ordering.order)
    requests = entries_by_request.agg(F.bool_or(F.isnull("reason")).alias("good"))
    total_count = F.sum("length")
    success_count = F.expr("sum(if(good, length, 0))")
    return (
        ordering.runs(requests, "good")
        .groupBy("request_date")
        .agg(
            total_count.alias("requests"),
            success_count.alias("good_requests"),
            percent(success_count, total_count).alias("availability_pct"),
            (
                success_count * target.denominator >= total_count * target.numerator
            ).alias("meets_aim"),
            F.expr("max(if(good, 0, length)) AS longest_failure_run"),
        )
    )


def compare_with_bars(
    quotes: DataFrame, bars: DataFrame, tolerance: int = DAY
) -> DataFrame:
    """As-of join each quote to the latest strictly earlier close in its series, within ``tolerance``.

    Quotes and closes are unioned into one timeline and the closes are forward filled.
    This needs only a sort, whereas a range join would pair every quote with a full day of bars.
    """
    quote_events, bounds = materialize_with_metrics(
        quotes.selectExpr(
            "payload_id", "series", "received_at AS ts", "price", "false AS is_bar"
        ),
        first=F.min(epoch_micros("ts")) - tolerance,
        last=F.max(epoch_micros("ts")),
    )
    closes = bars.filter(in_time_range("ts", **bounds) & F.isnotnull("close"))
    events = union_all(
        [
            quote_events,
            closes.selectExpr("series", "ts", "close AS price", "true AS is_bar"),
        ]
    )
    ordering = order_by_time(events, "is_bar", "payload_id")
    deduplicated = ordering.one_per_place(
        events, F.max("price").alias("price")
    ).selectExpr(
        "*", "if(is_bar, ts, NULL) AS bar_ts", "if(is_bar, price, NULL) AS bar_close"
    )
    timeline = ordering.last_known(deduplicated, ["bar_ts", "bar_close"])
    within_tolerance = epoch_micros("ts") - epoch_micros("last_bar_ts") <= tolerance
    matched = timeline.filter("NOT is_bar").select(
        "payload_id",
        "series",
        F.col("ts").alias("received_at"),
        "price",
        F.when(within_tolerance, F.col("last_bar_ts")).alias("bar_ts"),
        F.when(within_tolerance, F.col("last_bar_close")).alias("bar_close"),
    )
    return matched.withColumn(
        "deviation_pct", percent(F.expr("price - bar_close"), F.col("bar_close"))
    )

import json
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from barhouse.operators import quality, quotes, rosters
from tests.building import make_timestamp, payload, make_payloads, quote_body, values
from tests.comparing import assert_same_rows

KEYS = ["usd", "usd_24h_high", "usd_24h_low", "usd_24h_vol"]


def build_member_json(price: str = "1", volume: str = "4") -> str:
    return (
        f'{{"usd":{price},"usd_24h_high":2,"usd_24h_low":0.5,"usd_24h_vol":{volume}}}'
    )


def test_converts_quote_to_bar_at_fetch_time(spark):
    body = f'{{"coin":{build_member_json("69795", "572973.3769173219")}}}'
    bars_df = quotes.quotes_to_bars(
        quotes.parse_quotes(
            make_payloads(*[payload(1, "03-20 18:29:32.966440", body)] * 2)
        )
    )
    expected = (
        1,
        "coin",
        make_timestamp("03-20 18:29:32.966440"),
        69795,
        2,
        0.5,
        69795,
        Decimal("572973.3769173219"),
        69795,
    )
    assert [tuple(row) for row in bars_df.collect()] == [expected]


def test_null_price_fails_quality_check_and_missing_price_fails_parsing(spark):
    payloads_df = make_payloads(
        payload(1, "01-01", quote_body(coin=None)),
        payload(2, "01-01", '{"coin":{"usd":100,"usd_24h_vol":7}}'),
    )
    assert values(quotes.parse_payloads(payloads_df), "payload_id", "reason") == [
        (1, None),
        (2, "missing_key"),
    ]
    with pytest.raises(quality.QualityError, match="Found 1 null prices"):
        quality.require_no_null_closes(
            quality.null_close_report(
                quotes.quotes_to_bars(quotes.parse_quotes(payloads_df))
            )
        )


def test_parses_keys_for_requested_currency(spark):
    payloads_df = make_payloads(
        payload(1, "01-01", quote_body(coin=3).replace("usd", "eur"))
    )
    assert values(quotes.parse_quotes(payloads_df, "eur"), "price") == [3]


def expected_members(body: str) -> list[tuple]:
    """Parse a body as strict JSON with exact decimals into (series, (price, high, low, volume), reason) tuples."""

    def reject_constant(constant):
        raise ValueError(constant)

    def try_cast_decimal(value, integer_digits, scale):
        if not isinstance(value, Decimal) or value.copy_abs() > 10**30:
            return None
        rounded = value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=50))
        return rounded + 0 if rounded.copy_abs() < 10**integer_digits else None

    try:
        document = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        document = None
    if not document or not isinstance(document, dict):
        return [(None, None, "no_instrument" if document == {} else "not_json_object")]
    members = []
    for series, fields in document.items():
        if not isinstance(fields, dict) or not set(KEYS) <= set(fields):
            members.append((series, None, "missing_key"))
            continue
        quote_values = tuple(
            try_cast_decimal(
                fields[key], *((18, 10) if key.endswith("vol") else (10, 8))
            )
            for key in KEYS
        )
        is_valid = all(
            value is not None or fields[key] is None
            for key, value in zip(KEYS, quote_values, strict=True)
        )
        members.append(
            (series, quote_values, None) if is_valid else (series, None, "bad_value")
        )
    return members


def test_parsing_matches_strict_json_parser(spark):
    # Synthetic edge cases and deliberately malformed bodies.
    prices = [
        "null",
        '"1"',
        '"null:"',
        '"1:"',
        "true",
        "[1]",
        "{}",
        "NaN",
        "01",
        "1.",
        ".5",
        "+1",
        "-0",
        "0e99",
        "1E+2",
    ]
    prices += [
        "1e-99999999",
        "1e99999999",
        "0.000000005",
        "-5e-9",
        "9999999999.999999995",
        "1.2345678849999999999999e1",
    ]
    high_precision_member = build_member_json(
        "2.5e-1", "123456789012345678.12345678905"
    )
    valid_json = f'{{"a\\"\\u00e9":{build_member_json()}, "b":{high_precision_member},"c":[1,{{"d":null}}]}}'
    bodies = [f'{{"coin":{build_member_json(price)}}}' for price in prices] + [
        f'{{"a":{build_member_json("1")},"b":1,"\\u0061":{build_member_json("2")}}}',
        f'{{"a":{build_member_json()},"a":null}}',
        f'{{"a":{build_member_json('"x","usd":3')}}}',
        f'{{"a":{json.dumps(build_member_json())}}}',
        f'{{"end":{build_member_json()},"":{build_member_json()},"1":{build_member_json()}}}',
        *(
            valid_json + suffix
            for suffix in (
                " \n",
                "x",
                "}",
                "]",
                ",{}",
                ',{"end":""}]}',
                '],"values":[{}',
                '"',
            )
        ),
        *(
            "{1:2}",
            "{null:1}",
            "{'a':1}",
            '{"a":"\\1}',
            '{"a":"\n"}',
            '{"a":1,}',
            " ",
            "5",
            '"{}"',
            f"[{valid_json}]",
        ),
    ]
    rng = random.Random(0)
    for _ in range(1500):
        offset = rng.randrange(len(valid_json))
        bodies.append(
            valid_json[:offset]
            + rng.choice(["", *'{}[]":,\\.-e0 n'])
            + valid_json[offset + rng.choice([0, 1, 1, 5]) :]
        )

    actual = [[] for _ in bodies]
    for row in quotes.parse_payloads(
        make_payloads(*(payload(n, "01-01", body) for n, body in enumerate(bodies)))
    ).collect():
        quote_values = (
            None if row.reason else (row.price, row.high, row.low, row.volume)
        )
        actual[row.payload_id].append((row.series, quote_values, row.reason))
    for body, members in zip(bodies, actual, strict=True):
        assert sorted(members, key=lambda m: m[0]) == sorted(
            expected_members(body), key=lambda m: m[0]
        ), body


def test_availability_target_is_compared_exactly(spark):
    def make_requests(date, first_id, count):
        return [
            payload(first_id + n, date, quote_body(coin=1), 200 if n else 503)
            for n in range(count)
        ]

    report_df = quotes.feed_availability(
        make_payloads(
            *make_requests("01-01", 0, 1000), *make_requests("01-02", 1000, 999)
        )
    )
    assert values(report_df, "requests", "meets_aim", "longest_failure_run") == [
        (999, False, 1),
        (1000, True, 1),
    ]


def test_roster_keeps_stated_number_and_uses_fallback_only_when_invalid(spark):
    bodies = [
        '{"number":3,"people":[{"craft":"A","name":"P1"},{"name":"P2"}]}',
        '{"number":0,"people":[]}',
        '{"number":2}',
        '{"number":"x","people":[{"name":1,"name":"P3","craft":"B"}],"number":-7}',
    ]
    parsed_df = rosters.parse_rosters(
        make_payloads(*(payload(n, "01-01", body) for n, body in enumerate(bodies))),
        [("Spare", "C")],
    )
    assert_same_rows(
        rosters.build_messages(parsed_df, "Hi")
        .select("payload_id", "position", "message", "used_fallback", "stated_number")
        .collect(),
        [
            (0, 1, "P1 is currently in space flying on the A! Hi", False, 3),
            (0, 2, None, False, 3),
            (2, 1, "Spare is currently in space flying on the C! Hi", True, 1),
            (3, 1, "P3 is currently in space flying on the B! Hi", False, -7),
        ],
    )

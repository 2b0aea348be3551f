from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shiplens.functions import dates, measures, parsing
from shiplens.functions.text import words
from shiplens.operators.frames import create_literal_df
from tests.support.compare import rows
from tests.support.untidy import MALFORMED_NUMBERS, MALFORMED_TIMESTAMPS


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on each input value or argument tuple."""

    def run(column_fn, data_type, inputs):
        inputs = [
            values if isinstance(values, tuple) else (values,) for values in inputs
        ]
        schema = ", ".join(
            f"argument_{index} {data_type}" for index in range(len(inputs[0]))
        )
        input_df = create_literal_df(spark, inputs, schema)
        return [
            value for (value,) in rows(input_df.select(column_fn(*input_df.columns)))
        ]

    return run


def test_timestamps_are_parsed_as_utc(evaluate):
    texts = [
        f"{day} 02:15:59"
        for day in ("2018-10-07", "2016-02-29", "1969-12-31", "9999-12-31")
    ]
    assert evaluate(parsing.parse_time, "string", texts) == list(
        map(datetime.fromisoformat, texts)
    )


def test_malformed_timestamps_parse_to_null(evaluate):
    texts = [
        *MALFORMED_TIMESTAMPS,
        "2018-03-01 10:00:60",
        "2018-3-01 10:00:00",
        "2018-03-01 10:00:00.5",
    ]
    assert set(evaluate(parsing.parse_time, "string", texts)) == {None}


@pytest.mark.parametrize(
    "parse", [parsing.parse_decimal, parsing.parse_integer, parsing.parse_cents]
)
def test_malformed_numbers_parse_to_null(evaluate, parse):
    assert set(evaluate(parse, "string", MALFORMED_NUMBERS)) == {None}


def test_parses_decimals_and_integers(evaluate):
    assert evaluate(parsing.parse_decimal, "string", ["007.50", "-3"]) == [7.5, -3.0]
    integers = evaluate(
        parsing.parse_integer, "string", ["-2", "9" * 18, "1" * 19, "1.0"]
    )
    assert integers == [-2, 10**18 - 1, None, None]


def test_parse_cents_rounds_half_away_from_zero(evaluate):
    amounts = ["1.005", "-1.005", "1.0049", "12", "0.00" + "4" * 60]
    assert evaluate(parsing.parse_cents, "string", amounts) == [101, -101, 100, 1200, 0]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("calendar", [1, -1, -2, None]), ("elapsed", [0, 0, -1, None])],
)
def test_day_diff_supports_calendar_and_elapsed_modes(evaluate, mode, expected):
    def days_between(end, start):
        return dates.day_diff(parsing.parse_time(end), parsing.parse_time(start), mode)

    night = "2018-01-01 23:00:00"
    morning = "2018-01-02 01:00:00"
    later = "2018-01-03 01:00:00"
    intervals = [(morning, night), (night, morning), (night, later), (None, night)]
    assert evaluate(days_between, "string", intervals) == expected


def test_day_diff_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="business"):
        dates.day_diff("end", "start", "business")


def test_pre_epoch_dates_round_down(evaluate):
    def parse_utc_date(text):
        return dates.utc_date(parsing.parse_time(text))

    assert evaluate(parse_utc_date, "string", ["1969-12-31 23:00:00"]) == [
        date(1969, 12, 31)
    ]


def test_local_timestamps_repeat_an_hour_when_dst_ends(evaluate):
    def to_local_time(text):
        return dates.to_local_timestamp(parsing.parse_time(text), "America/Sao_Paulo")

    utc_times = ["2018-02-18 01:30:00", "2018-02-18 02:30:00"]
    assert (
        evaluate(to_local_time, "string", utc_times)
        == [datetime(2018, 2, 17, 23, 30)] * 2
    )


def test_latency_score(evaluate):
    delay_and_estimated_days = [(3, 5), (1, 0), (None, 5), (-2, 4), (6, 2)]
    scores = evaluate(measures.latency_score, "double", delay_and_estimated_days)
    assert scores == [0.4, None, None, 1.0, -2.0]


def test_freight_ratio_is_null_for_zero_or_null_price(evaluate):
    ratios = evaluate(measures.freight_ratio, "double", [(1, 4), (1, 0), (1, None)])
    assert ratios == [0.25, None, None]


def test_great_circle_distance(evaluate):
    coordinates = [(10, 20, 10, 20), (0, 179.5, 0, -179.5), (30, 0, -30, 180)]
    distances = evaluate(measures.great_circle_km, "double", coordinates)
    assert distances == pytest.approx([0, 111.195, 20015.087], abs=1e-3)


def test_stddev_from_sums_preserves_precision_with_large_mean(spark):
    df = spark.range(3_000_000, 3_000_003)
    stddev = measures.stddev_from_sums(
        count("id"), F.sum("id"), measures.sum_of_squares("id")
    )
    assert rows(df.agg(stddev)) == [(1.0,)]


def test_tokenization_normalizes_case_whitespace_and_unicode(evaluate):
    texts = ["Não chegou, straße 😠", "  NA\u0303O\n\tCHEGOU ,STRASSE😠", "?!"]
    expected = ["não", "chegou", "strasse", "😠"]
    assert evaluate(words, "string", texts) == [expected, expected, []]

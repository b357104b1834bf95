"""Test column expressions on hand-written cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from manchete.catalogue.sections import EXTENDED, SectionRules
from manchete.functions import parsing, periods, scores, text
from tests import made_up


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, cases: dict, dtype: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {dtype}"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_column_results


def test_to_number_parses_only_finite_decimals(check):
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2f",
        "12,5",
        "",
        " ",
        ".",
        "1e",
        "1e999",
        "0x10",
        "٣",
        "4\n",
        "\t4",
        None,
    ]
    valid = {
        "3": 3.0,
        " 7.5 ": 7.5,
        "-.5": -0.5,
        "+5.": 5.0,
        "1E2": 100.0,
        "1e-999": 0.0,
    }
    check(parsing.to_number, {**valid, **dict.fromkeys(invalid)})


def test_from_epoch_millis_accepts_at_most_thirteen_digits(check):
    invalid = ["", "-1", " 1", "1.0", "17100000000000", "1\n", None]
    cases = {
        "0": 0,
        "0012": 12,
        "9999999999999": 9_999_999_999_999,
        **dict.fromkeys(invalid),
    }
    check(lambda value: F.unix_millis(parsing.from_epoch_millis(value)), cases)


def test_parse_timestamp_requires_valid_time_and_exact_format(check):
    valid = ["2024-03-01 13:05:00-03:00", "2024-02-29 23:59:59+05:45"]
    valid += ["2024-03-10 02:30:00-23:59", "0001-01-02 00:00:00+00:00"]
    out_of_range = [
        f"{day} 10:00:00+00:00" for day in ("2023-02-29", "2024-13-01", "0000-01-01")
    ]
    out_of_range += [f"2024-03-01 {time}+00:00" for time in ("24:00:00", "10:00:60")]
    malformed = [
        "2024-03-01T10:00:00+00:00",
        "2024-03-01 10:00:00Z",
        "2024-03-01 10:00:00+00:00\n",
        "",
        None,
    ]
    cases = {
        ts: datetime.fromisoformat(ts).timestamp() for ts in valid
    } | dict.fromkeys(out_of_range + malformed)
    check(lambda value: F.unix_seconds(parsing.parse_timestamp(value)), cases)


def test_lists_split_only_on_comma_space_delimiter(check):
    cases = {
        "a, b": ["a", "b"],
        "a,b": ["a,b"],
        ", ,  é, ": ["", "", " é", ""],
        "": [""],
        None: [None],
    }
    check(parsing.split_list, cases)
    check(parsing.list_length, {raw: len(items) for raw, items in cases.items()})


def test_periods_use_utc_and_support_pre_epoch_timestamps(check):
    day_micros = periods.to_micros(periods.DAY)
    dates = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        day_micros - 1: date(1970, 1, 1),
    }
    check(lambda value: periods.utc_date(F.timestamp_micros(value)), dates, "long")
    after_dst_transition = 19_800 * day_micros
    check(
        lambda value: F.unix_micros(
            periods.shift_timestamp(F.timestamp_micros(value), timedelta(days=-30))
        ),
        {after_dst_transition: after_dst_transition - 30 * day_micros},
        "long",
    )


def test_terms_are_unicode_words_of_at_least_two_characters(check):
    cases = {
        "A ELEIÇÃO de 2022, é pop-arte": ["eleição", "de", "2022", "pop", "arte"],
        "cafézinho x² a_b": ["cafe", "zinho", "x²", "a_b"],
        "ΟΔΟΣ 台北 📰📰 \U00010400 \U00010400\U00010400": [
            "οδος",
            "台北",
            "\U00010428\U00010428",
        ],
        "": [],
    }
    check(text.terms, cases)


def test_content_text_repeats_labels_for_each_keyword(check):
    def build_content(words):
        return text.content_text(text.terms(words), F.lit("sp"), F.lit("Estados"))

    check(build_content, {"aa bb": "aa sp Estados bb sp Estados", "": "sp Estados"})


def test_engagement_weight_is_unclamped_and_null_for_zero_time_scale(check):
    check(
        lambda time: scores.engagement_weight(time, F.lit(150.0), 200.0),
        {200: 1.25, -400: -0.25, None: None},
        "int",
    )
    check(
        lambda time: scores.engagement_weight(time, F.lit(50.0), 0.0), {0: None}, "int"
    )


@pytest.mark.parametrize("most_constants", [1000, 0], ids=["constants", "joined"])
def test_sections_and_groups_follow_rule_tables(spark, monkeypatch, most_constants):
    monkeypatch.setattr("manchete.sources.tables.MOST_CONSTANTS", most_constants)
    tables = [
        made_up.make_arrow_table(name, made_up.RULE_TABLES[name])
        for name in ("section_aliases", "section_groups")
    ]
    rules = SectionRules.from_tables(*map(spark.createDataFrame, tables))
    section_by_url = {
        "http://a.example.com/sao-paulo/x": "sp",
        "http://a.example.com/paraiba": "paraiba",
        "http://a.example.com/SP?page=2/x": "SP?page=2",
        "http://a.example.com//b.example.com/mundo/x": "mundo",
        "http://a.example.com.br/sp/x": None,
        None: None,
    }
    categorized_df = rules.categorize(
        spark.createDataFrame(zip(section_by_url), "url string")
    )
    assert dict(categorized_df.select("url", "section").collect()) == section_by_url
    sections_df = spark.createDataFrame(
        zip(["sp", "economia", "mundo", None]), "section string"
    )
    group_by_section = {
        "sp": "Estados",
        "economia": "Temas",
        "mundo": "Outro",
        None: "Outro",
    }
    assert dict(rules.with_group(sections_df).collect()) == group_by_section
    assert {("mundo", "Temas"), ("economia", "Outro")} <= set(
        rules.with_group(sections_df, EXTENDED).collect()
    )

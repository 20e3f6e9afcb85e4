"""Test column expressions against pure-Python reference results."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, lit

from citelake.functions.batch_names import (
    batch_name,
    concept_in_name,
    folder_name,
    time_in_name,
)
from citelake.functions.numbers import try_whole_number, whole_number
from citelake.plans.runs import Run
from citelake.schemas import TEXT, struct_schema
from citelake.sources.inputs import create_parameter_table


def apply_to_texts(spark, column_fn, texts):
    df = create_parameter_table(
        spark, ({"text": text} for text in texts), struct_schema(text=TEXT)
    )
    return dict(df.select("text", column_fn(col("text"))).collect())


def reference_parse_long(text):
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None
    number = Decimal(text.strip())
    return int(number) if -(2**63) - 1 < number < 2**63 else None


def test_whole_number_truncates_decimals_and_defaults_invalid_input_to_zero(spark):
    expected = {
        "12.9": 12,
        "-3.7": -3,
        "1e3": 1000,
        " 2023\n": 2023,
        "007": 7,
        "+.5e1": 5,
        "5.": 5,
        "-0.9": 0,
    }
    expected |= dict.fromkeys(
        [None, "", ".", "e3", "1,000", "NaN", "inf", "5d", "0x10", "true", "٣", "1 2"],
        0,
    )
    assert apply_to_texts(spark, whole_number, expected) == expected


def test_try_whole_number_is_exact_up_to_int64_bounds(spark):
    expected = {
        "9223372036854775807.9": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808": -(2**63),
        "-9223372036854775809": None,
        "9007199254740993.0": 9007199254740993,
        "0." + "9" * 60: 0,
        "0" * 60 + "1": 1,
        "0e99999999999": 0,
        "1e99999999999": None,
        "1e-99999999999": 0,
    }
    assert apply_to_texts(spark, try_whole_number, expected) == expected


def test_try_whole_number_matches_decimal_reference_on_random_strings(spark):
    rng = Random(1)
    texts = {
        "".join(rng.choices("0001234599..eE+- ", k=rng.randrange(1, 9)))
        for _ in range(20_000)
    }
    assert apply_to_texts(spark, try_whole_number, texts) == {
        text: reference_parse_long(text) for text in texts
    }


def test_batch_name_round_trips(spark):
    run = Run(datetime(2026, 3, 8, 2, 30, 5), 0xC0FFEE)
    names = apply_to_texts(
        spark,
        lambda text: batch_name(text, run.start_time(), lit(0x1200C0FFEF)),
        ["Deep sea 2"],
    )
    assert names == {"Deep sea 2": "works_Deep_sea_2_20260308_023005_00c0ffef.json"}
    assert list(apply_to_texts(spark, concept_in_name, names.values()).values()) == [
        "Deep sea 2"
    ]
    assert list(apply_to_texts(spark, time_in_name, names.values()).values()) == [
        run.started_at
    ]
    assert Run.from_id(run.id) == run


def test_malformed_batch_names_have_null_timestamp(spark):
    names = [
        "works__20260101_000000_00000000.json",
        "works_X_20260230_000000_00000000.json",
        "works_X_20260101_240000_00000000.json",
        "works_X_20260101_000060_00000000.json",
        "works_X_20260101_000000_0000000A.json",
        "works_X_20260101_000000_00000000.json\n",
        "works_X_20260101_000000_00000000.json.tmp",
    ]
    assert apply_to_texts(spark, time_in_name, names) == dict.fromkeys(names)


def test_folder_names_are_sanitized_and_truncated(spark):
    folders = apply_to_texts(
        spark, folder_name, ["../é%/x.json", "w" * 500 + "_end.json"]
    )
    assert list(folders.values()) == ["..----x.json", "w" * 121 + "_end.json"]

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import LONG_MAX, LONG_MIN, frame
from wedgework.functions.draws import random_integer, stochastic_round, uniform
from wedgework.functions.text import name_id, parse_finite_double, parse_long
from wedgework.functions.wedges import Binning, hoeffding_error, pair_count


def evaluate(spark, column_fn, values, data_type):
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_bins_start_at_known_degrees(spark):
    starts = [
        999,
        1000,
        1002,
        1005,
        1014,
        1038,
        1103,
        1279,
        1760,
        3066,
        6616,
        16267,
        42501,
    ]
    bins = evaluate(
        spark, Binning().bin_of, starts + [start - 1 for start in starts], "bigint"
    )
    assert [(bins[start - 1], bins[start]) for start in starts] == [
        (n - 1, n) for n in range(999, 1012)
    ]


def test_binning_respects_tau_and_omega(spark):
    bins = evaluate(spark, Binning(tau=10, omega=5).bin_of, [9, 10, 500], "bigint")
    assert bins == {
        9: 9,
        10: 10,
        500: 10 + math.floor(math.log(1 + 4 * 490 / math.log(5))),
    }


@pytest.mark.parametrize("options", [{"tau": 0}, {"omega": 1}])
def test_binning_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        Binning(**options)


def test_pair_count_is_exact_up_to_long_max(spark):
    sizes = [0, 1, 2, 3, 46_342, 2**32 - 1, 2**32]
    assert evaluate(spark, pair_count, sizes, "bigint") == {
        n: math.comb(n, 2) for n in sizes
    }


def test_hoeffding_error_bound(spark):
    errors = evaluate(spark, hoeffding_error, [0, 10_000], "bigint")
    assert errors == {0: None, 10_000: pytest.approx(0.016276, abs=1e-6)}


def test_parse_long_accepts_only_sign_and_ascii_digits(spark):
    valid = {
        " +007 ": 7,
        "-0": 0,
        str(LONG_MAX): LONG_MAX,
        str(LONG_MIN): LONG_MIN,
        "0" * 40 + "1": 1,
    }
    # Synthetic malformed fields.
    invalid = [
        "",
        "+",
        "--1",
        "1.0",
        "1e3",
        "0x1",
        "1 2",
        "1L",
        "\t1",
        "1\n",
        " 1",
        "١",
        str(2**63),
        None,
    ]
    assert evaluate(
        spark, parse_long, [*valid, *invalid], "string"
    ) == valid | dict.fromkeys(invalid)


def test_parse_finite_double(spark):
    valid = {
        " 0.25": 0.25,
        "4.0E-4": 4e-4,
        "4e-05": 4e-5,
        "-3": -3.0,
        ".5": 0.5,
        "+2.": 2.0,
    }
    invalid = [
        "",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1e",
        "0.5d",
        "0x1p3",
        '"1"',
        None,
    ]
    assert evaluate(
        spark, parse_finite_double, [*valid, *invalid], "string"
    ) == valid | dict.fromkeys(invalid)


def test_name_id_is_md5_prefix_of_trimmed_name(spark):
    trimmed_by_name = {
        "1": "1",
        "é": "é",
        "é": "é",
        "\x00\t a b\r\n": "a b",
        " a": " a",
        "  ": "",
    }
    ids = evaluate(spark, name_id, [*trimmed_by_name, None], "string")
    for name, trimmed in trimmed_by_name.items():
        assert ids[name] == int.from_bytes(
            hashlib.md5(trimmed.encode()).digest()[:8], "little", signed=True
        )
    assert (ids["1"], ids[None]) == (-9069201126804239676, None)


def test_random_draws_are_uniform_and_independent(spark):
    uniform_col = uniform(1, "first", "id")
    stats = (
        spark.range(100_000)
        .agg(
            F.avg(uniform_col),
            F.avg(random_integer(7, 1, "die", "id")),
            F.avg(stochastic_round(F.lit(2.3), 1, "quota", "id")),
            F.corr(uniform_col, uniform(1, "second", "id")),
            F.corr(uniform_col, uniform(2, "first", "id")),
            F.corr(uniform_col, uniform(1, "first", F.col("id") + 1)),
        )
        .first()
    )
    assert list(stats) == pytest.approx([0.5, 3, 2.3, 0, 0, 0], abs=0.02)

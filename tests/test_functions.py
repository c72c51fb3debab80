"""Tests for column functions."""

import math
from datetime import UTC, date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from tests.support import to_tuples
from varietal.functions import distributions, moments, parsing, scores, words
from varietal.functions.lookups import lookup_values
from varietal.sources.tables import create_local_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_local_table(spark, [(value,) for value in values], f"x {data_type}")
        return [value for (value,) in to_tuples(df.select(column_fn(col("x"))))]

    return evaluate


def test_epoch_day_parses_up_to_ten_digits_as_utc_date(apply):
    inputs = [
        "0",
        "86399",
        "1669852800",
        "9999999999",
        "1669852800000",
        " 1",
        "1\n",
        "-1",
        "",
        None,
    ]
    expected_dates = [
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(2022, 12, 1),
        date(2286, 11, 20),
    ]
    assert apply(parsing.epoch_day, inputs) == expected_dates + [None] * 6


def test_number_accepts_only_decimal_and_scientific_notation(apply):
    inputs = [
        "+120",
        "9.1E8",
        "-3e-1",
        "NaN",
        "2,000",
        "5.",
        "1d",
        "٣",
        " 1",
        "Infinity",
    ]
    assert apply(parsing.number, inputs) == [120, 9.1e8, -0.3] + [None] * 7


def test_parse_integer_rejects_fractions_and_overflow(apply):
    inputs = ["12", "12.0", "1.2E3", "12.5", "3000000000", "9" * 50, "x"]
    assert (
        apply(lambda x: parsing.parse_integer(x, "int"), inputs)
        == [12, 12, 1200] + [None] * 4
    )


def test_iso_instant_applies_offset_and_defaults_to_utc(apply):
    equivalent_inputs = [
        "2024-03-01T12:00:00.000Z",
        "2024-03-01T14:00:00+02:00",
        "2024-03-01T12:00",
    ]
    expected = [datetime(2024, 3, 1, 12, tzinfo=UTC)] * 3 + [None] * 3
    assert (
        apply(
            parsing.iso_instant,
            [*equivalent_inputs, "2024-02-30T00:00:00Z", "now", "2024"],
        )
        == expected
    )


def test_parse_strict_json_requires_exactly_one_complete_value(apply):
    # All inputs except the first are intentionally malformed.
    inputs = [
        ' {"a": 1}\n',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        "",
        None,
    ]
    inputs += ['{"a": 1}]}', '{"a": 1}}', '{"b": "unclosed\t, "a": 1}']
    parsed = apply(
        lambda x: parsing.parse_strict_json(x, "struct<a: int, b: string>")["a"], inputs
    )
    assert parsed == [1] + [None] * 9


def test_normal_cdf_and_quantile_match_stdlib(apply):
    z_scores = [-6.0, -1.0, 0.0, 0.3, 45.0]
    probabilities = [1e-5, 0.2, 0.5, 0.975]
    cdfs = apply(distributions.normal_cdf, [*z_scores, None], "double")
    assert cdfs == pytest.approx([*map(NormalDist().cdf, z_scores), None], abs=1e-13)
    quantiles = apply(distributions.normal_quantile, probabilities, "double")
    assert quantiles == pytest.approx(
        list(map(NormalDist().inv_cdf, probabilities)), abs=1e-10
    )


def test_t_distribution_p_values_match_closed_form(apply):
    def compute_p_values(t_stats, dof):
        return apply(
            lambda t: distributions.t_two_sided_p(t, lit(dof)), t_stats, "double"
        )

    t_stats = [0.0, 1e-8, -0.5, 2.0, 1e6]
    cauchy_p_values = [1 - 2 * math.atan(abs(t)) / math.pi for t in t_stats]
    assert compute_p_values(t_stats, 1) == pytest.approx(cauchy_p_values, abs=1e-13)
    assert compute_p_values([2.0], 198) == pytest.approx([0.046867], abs=1e-6)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 2, 3, 10], (2.028699, 4.272147)),
        ([1, 2, 3], (0, None)),
        ([0.1] * 7, (None, None)),
    ],
)
def test_skewness_and_kurtosis_are_bias_corrected(spark, values, expected):
    df = create_local_table(spark, [(float(value),) for value in values], "x double")
    stats = df.agg(moments.sample_skewness("x"), moments.sample_kurtosis("x")).first()
    assert tuple(stats) == pytest.approx(expected, abs=1e-6)


def test_contains_any_word_matches_whole_words_case_sensitively(apply):
    matching = ["rice,egg,oil", "egg_yolk", "soy sauce", "oil\negg"]
    non_matching = [
        "eggs",
        "eggplant",
        "boiled_egg",
        "Egg",
        "éegg",
        "egg豆",
        "egg2",
        "",
        None,
    ]
    results = apply(
        lambda x: words.contains_any_word(x, ["egg", "soy"]), matching + non_matching
    )
    assert results == [True] * len(matching) + [False] * len(non_matching)


def test_tokens_preserve_accents_and_underscores(apply):
    assert apply(words.tokens, ["CRÈME, a soy_sauce;豆腐 x2"]) == [
        ["crème", "soy_sauce", "豆腐", "x2"]
    ]


def test_score_functions_handle_ties_and_extreme_values(apply):
    logits = [[1.0, 3.0, 3.0], [3e38, -3e38, 0.0]]
    assert apply(scores.argmax, logits, "array<float>") == [1, 0]
    losses = apply(lambda x: scores.cross_entropy(x, lit(1), 3), logits, "array<float>")
    assert losses == pytest.approx([math.log(2 + math.exp(-2)), 6e38])
    invalid_logits = [
        [1.0, 2.0],
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [-math.inf, math.inf, 0.0],
        None,
    ]
    results = apply(
        lambda x: scores.all_finite(x, 3), logits + invalid_logits, "array<float>"
    )
    assert list(map(bool, results)) == [True, True] + [False] * 5


def test_lookups_return_null_for_missing_keys(apply):
    names = apply(lambda x: scores.class_name(x, ["a", "b"]), [1, -1, 2, None], "int")
    assert names == ["b", None, None, None]
    assert apply(lambda x: lookup_values(x, {'é"': ["1"]}), ['é"', "e", None]) == [
        ["1"],
        None,
        None,
    ]
    assert apply(lambda x: lookup_values(x, {}), ["a"]) == [None]

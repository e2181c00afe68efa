import random

from pyspark.sql import functions as F

from starmart.functions import text
from tests.helpers import evaluate_expression


def generate_random_texts() -> list[str]:
    """Generate random strings of letters, symbols and whitespace from several Unicode scripts."""
    rng = random.Random(1)
    alphabet = [
        *"aBz9éÉßǆИя王-'.$\\ ",
        "\t",
        "\n",
        "\u00a0",
        "\u2003",
        "\x1f",
        "\u0301",
        "😀",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(3000)]


def test_normalization_matches_python_string_methods(spark):
    texts = generate_random_texts()
    value = F.col("value")
    normalizers = (
        text.strip_text,
        text.title_case,
        text.normalize_email,
        text.normalize_code,
    )
    actual = evaluate_expression(
        spark, F.array(*(normalize(value) for normalize in normalizers)), texts
    )
    stripped = map(str.strip, texts)
    assert actual == [[s, s.title(), s.lower(), s.upper()] for s in stripped]


def test_title_case_starts_a_word_after_any_uncased_character(spark):
    inputs = ["o'neil", "ANNA-LEE", "24h", "ΟΔΥΣΣΕΥΣ", "Already Tidy", "a  b", None]
    expected = ["O'Neil", "Anna-Lee", "24H", "Οδυσσευς", "Already Tidy", "A  B", None]
    assert (
        evaluate_expression(spark, text.title_case(F.col("value")), inputs) == expected
    )


def test_title_case_handles_long_strings(spark):
    inputs = ["Ab " * 50_000 + "Ab", " " * 50_000 + "ab-" * 50_000]
    actual = evaluate_expression(spark, text.title_case(F.col("value")), inputs)
    assert actual == [value.strip().title() for value in inputs]


def test_contains_any_matches_literal_substrings(spark):
    inputs = ["C++ tutor", "c++ TUTOR", "CC", None]
    assert evaluate_expression(spark, text.contains_any("value", ["C++"]), inputs) == [
        True,
        False,
        False,
        None,
    ]
    case_insensitive_match = text.contains_any(
        "value", ["C++", "dean"], ignore_case=True
    )
    assert evaluate_expression(spark, case_insensitive_match, inputs) == [
        True,
        True,
        False,
        None,
    ]
    assert (
        evaluate_expression(spark, text.contains_any("value", []), inputs)
        == [False] * 4
    )

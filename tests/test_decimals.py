import math
import random
from decimal import Decimal
from fractions import Fraction

from almoner.functions.decimals import percent, ratio


def round_half_up_to_cents(value):
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Fraction(cents if value >= 0 else -cents, 100)


def test_division_avoids_double_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(n), Decimal(d))
        for n, d in [
            ("100.00", "20001"),
            ("0.01", "2"),
            ("-0.01", "2"),
            ("0.01", "-200"),
            ("49999999999.99", "10000000000000.00"),
            ("99999999999999999999.99", "0.01"),
        ]
    ]
    cent_pairs = [
        (rng.randint(-(10**9), 10**9), rng.randint(1, 400)) for _ in range(500)
    ]
    pairs += [(Decimal(n) / 100, Decimal(d) / 100) for n, d in cent_pairs]
    df = spark.createDataFrame(pairs, "n decimal(38,2), d decimal(38,2)")
    for n, d, quotient, percentage in df.select(
        "*", ratio("n", "d"), percent("n", "d")
    ).collect():
        assert Fraction(quotient) == round_half_up_to_cents(Fraction(n) / Fraction(d))
        assert Fraction(percentage) == round_half_up_to_cents(
            100 * Fraction(n) / Fraction(d)
        )


def test_zero_divisor_or_null_operand_returns_null(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (None, 1)], "n long, d long")
    assert set(df.select(ratio("n", "d"), percent("n", "d")).collect()) == {
        (None, None)
    }

"""Property tests of the exact numeric helpers against Python's exact arithmetic."""

import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.functions import round_ratio
from basketry.functions.quantiles import exact_percentiles

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _round(num, den, half_even):
    x = Fraction(num, den) * 100
    floor = math.floor(abs(x))
    rest = abs(x) - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and (not half_even or floor % 2 == 1)):
        floor += 1
    return (floor if x >= 0 else -floor) / 100


pairs = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                 min_size=1, max_size=40)


@SETTINGS
@given(pairs, st.booleans())
def test_round_ratio_is_exact(spark, rows, half_even):
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = [r.r for r in df.select(round_ratio("a", "b", half_even=half_even).alias("r")).collect()]
    assert got == [_round(a, b, half_even) for a, b in rows]


values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                  min_size=1, max_size=60)


@SETTINGS
@given(values, st.lists(st.sampled_from([0.0, 0.1, 0.2, 0.25, 0.5, 0.75, 0.8, 0.99, 1.0]), min_size=1, max_size=4))
def test_exact_percentiles_match_sorting(spark, vals, probs):
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_percentiles(df, "v", probs)
    known = sorted(v for v in vals if v is not None)
    if not known:
        assert got == [None] * len(probs)
        return
    for p, g in zip(probs, got):
        pos = p * (len(known) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        assert g == known[lo] + (pos - lo) * (known[hi] - known[lo])

"""Property tests: column expressions against plain-Python statements of the same rules."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelflake.functions.basket import basket_is_checkable, basket_total, basket_units
from shelflake.functions.text import normalize_title
from shelflake.schemas import ITEM

PROFILE = settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Letters of several scripts, digits, punctuation and white space, including
# characters whose case mapping is unusual.
ALPHABET = st.sampled_from(list("abcXYZ éÉàÀçÇñÑöÖ '-2!.,:\t\n ")
                           + ["ß", "İ", "ı", "Σ", "ς", "Ω", "日", "本"])


def py_normalize(text):
    text = ("" if text is None else text).strip()
    return text.title() if text.isupper() else text


@PROFILE
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=20)), min_size=1, max_size=40))
def test_normalize_title_matches_python(spark, texts):
    # Titles whose upper/lower mappings change their length are left out: the
    # two libraries agree on the rule but not on such rare mappings.
    texts = [t for t in texts if t is None or all(len(c.upper()) == 1 and len(c.lower()) == 1 for c in t)]
    if not texts:
        return
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", normalize_title(F.col("t"))).collect())
    for i, t in enumerate(texts):
        assert got[i] == py_normalize(t), repr(t)


ITEMS = st.lists(st.one_of(
    st.none(),
    st.tuples(st.just("x"), st.just("t"), st.just("g"),
              st.one_of(st.none(), st.integers(0, 100000).map(lambda c: c / 100)),
              st.one_of(st.none(), st.integers(-5, 10)))), max_size=5)


def py_total(items):
    total = Decimal(0)
    for it in items:
        price = Decimal(repr(it[3])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        total += price * max(it[4], 0)
    return float(total)


@PROFILE
@given(st.lists(st.one_of(st.none(), ITEMS), min_size=1, max_size=20))
def test_basket_arithmetic_matches_python(spark, baskets):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)],
                               f"i int, items array<{ITEM.simpleString()}>")
    rows = df.select("i", basket_units(F.col("items")).alias("u"), basket_total(F.col("items")).alias("t"),
                     basket_is_checkable(F.col("items"), F.lit(1.0)).alias("ok")).collect()
    for r in rows:
        items = baskets[r["i"]]
        if items is None:
            assert r["u"] is None and r["ok"] is False
            continue
        assert r["u"] == sum((it[4] or 0) for it in items if it is not None)
        checkable = all(it is not None and it[3] is not None and it[4] is not None for it in items)
        assert r["ok"] is checkable
        if checkable:
            assert r["t"] == py_total(items)

"""Number parsing and half-star ratings against a plain Python model."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.functions.values import to_number
from tallyspark.plans.ratings import half_star

# Characters that make up numbers, near-numbers and the blanks around them;
# the no-break space is not a blank for the parser.
ALPHABET = "0123456789.+-eE \t,xN "
_MODEL = re.compile(r"[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0b\f\r]*")


def model_number(text):
    if text is None:
        return None
    m = _MODEL.fullmatch(text)
    return float(m.group(1)) if m else None


def model_half_star(text):
    v = model_number(text)
    return v if v is not None and 0.5 <= v <= 5.0 and v * 2 == int(v * 2) else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=20))
def test_to_number_and_half_star_match_the_model(spark, texts):
    texts = texts + ["4", "3.50", " 4.5 ", "5.5", "0", "NaN", "4,5", "1e400", ".5", "5.", "+1", "-0.5"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, rating string")
    got = {r.i: (r.v, r.h) for r in df.select("i", to_number("rating").alias("v"), half_star("rating").alias("h")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (model_number(t), model_half_star(t)), t

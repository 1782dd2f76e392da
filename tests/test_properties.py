"""Generated strings: Spark trimming and classification agree with plain
Python string semantics (str.strip, str.upper, substring tests)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import classify as C
from ledgerlens.functions.text import trim_ws

# Letters, digits, separators and the white space a shop export can carry.
ALPHABET = list("abcAB019 _-") + ["\t", "\n", " ", " ", "　", "\x1c", "\x85", "é"]
WORDS = list(C.SERVICE_WORDS + C.ADJUSTMENT_WORDS) + ["post", "gift_", "GIFT_0001_20", "M", "dot"]
text = st.one_of(
    st.text(alphabet=st.sampled_from(ALPHABET), max_size=12),
    st.builds(lambda a, w, b: a + w + b, st.text(alphabet=st.sampled_from(ALPHABET), max_size=3),
              st.sampled_from(WORDS), st.text(alphabet=st.sampled_from(ALPHABET), max_size=3)),
)


def python_class(code: str, desc: str | None) -> str:
    code_u = code.upper()
    desc_u = desc.upper() if desc is not None else None
    if code_u in C.SERVICE_CODES or (desc_u is not None and any(w in desc_u for w in C.SERVICE_WORDS)):
        return C.SERVICE
    if code_u in C.ADJUSTMENT_CODES or (desc_u is not None and any(w in desc_u for w in C.ADJUSTMENT_WORDS)):
        return C.ADJUSTMENT
    if code_u.startswith(C.VOUCHER_PREFIX):
        return C.GIFT_VOUCHER
    return C.MERCHANDISE


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, st.one_of(st.none(), text)), min_size=1, max_size=40))
def test_trim_and_class_match_python(spark, rows):
    df = spark.createDataFrame(rows, "code string, descr string")
    got = df.select(trim_ws("code").alias("c"), trim_ws("descr").alias("d")).collect()
    for (code, desc), r in zip(rows, got):
        assert r["c"] == code.strip()
        assert r["d"] == (desc.strip() if desc is not None else None)
    classes = df.select(C.product_class(trim_ws("code"), trim_ws("descr")).alias("k")).collect()
    for (code, desc), r in zip(rows, classes):
        assert r["k"] == python_class(code.strip(), desc.strip() if desc is not None else None)

"""CSV field splitting, cleaning and blank detection against the written rules."""

from hypothesis import given, settings
from hypothesis import strategies as st

import model
from helpers import one_column, tagged
from landfall.operators import ingest

# Made-up lines: quoting, padding, empty and extra fields.
SPLIT_CASES = [
    ('1,John Doe,Jakarta', ["1", "John Doe", "Jakarta"]),
    ('2,"Jane Doe","New York, NY"', ["2", "Jane Doe", "New York, NY"]),
    ('3,"A ""B"" C",X', ["3", 'A "B" C', "X"]),
    ('4,"  pad  ", Y ', ["4", "pad", "Y"]),
    ("5,,", ["5", "", ""]),
    ('6,"",Z', ["6", "", "Z"]),
    ("7,A,B,extra", ["7", "A", "B", "extra"]),
    ('8,ab"c,d"e,F', ["8", "abc,de", "F"]),
    ('9,A,"open, end', ["9", "A", "open, end"]),
    ('10,"open,B', ["10", "open,B"]),
    ("11,A", ["11", "A"]),
    ('12,a""b,C', ["12", "ab", "C"]),
    ('13,"a\\",B', ["13", "a\\", "B"]),
    ('14,"""",C', ["14", '"', "C"]),
    ("", [""]),
    ("\ufeff\t x ,y\t", ["x", "y"]),
]


def test_split_cases(spark):
    df = ingest.stage(tagged(spark, "customer", [c for c, _ in SPLIT_CASES]))
    assert one_column(df, "fields") == [f for _, f in SPLIT_CASES]
    assert one_column(df, "n_fields") == [len(f) for _, f in SPLIT_CASES]


CLEAN_CASES = [
    ("\ufeff  a b \t", "a b"),
    ("\ufeff\ufeffx", "\ufeffx"),
    (" \ufeffid", "\ufeffid"),
    ("\u00a0x\u00a0", "\u00a0x\u00a0"),
    ("\x00\x1fq\x20", "q"),
]


def test_clean_cases(spark):
    df = ingest.stage(tagged(spark, "customer", [c for c, _ in CLEAN_CASES]))
    assert one_column(df, "clean") == [c for _, c in CLEAN_CASES]


BLANK_CASES = [
    ("", True),
    (" \t", True),
    ("\u2003", True),
    ("\u3000\u2028", True),
    ("\u00a0", False),
    ("\u2007", False),
    ("\ufeff", False),
    ("\x1c\x1f\x0b", True),
    ("\x00", False),
    (" a ", False),
]


def test_blank_cases(spark):
    df = ingest.stage(tagged(spark, "customer", [c for c, _ in BLANK_CASES]))
    assert one_column(df, "blank") == [b for _, b in BLANK_CASES]
    assert [model.is_blank(c) for c, _ in BLANK_CASES] == [b for _, b in BLANK_CASES]


# Made-up line fragments for the property test: commas, quotes, padding,
# a byte-order mark and a few non-ASCII characters.
LINE_ALPHABET = st.sampled_from(list('ab,"  \t\ufeff\u00e9\u2003\\x1'))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=LINE_ALPHABET, max_size=24), min_size=1, max_size=40))
def test_split_matches_model(spark, lines):
    df = ingest.stage(tagged(spark, "order", lines))
    got = one_column(df, "fields")
    assert got == [model.split(model.clean(v)) for v in lines]

"""Column functions against plain-Python statements of the same rules.

Inputs are made up for the test, including malformed times and dirty prices.
"""

import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from transitlake.functions.labels import count_share_label, grouped_count, line_type_label
from transitlake.functions.money import brl_label, parse_price
from transitlake.functions.text import equals_folded, startswith_folded
from transitlake.functions.times import clock_time, service_seconds

TIME = re.compile(r"([0-9]+):([0-5][0-9]):([0-5][0-9])")


def clock_reference(text):
    if text is None:
        return "00:00"
    m = TIME.fullmatch(text)
    if not m:
        return "00:00"
    return f"{int(m.group(1)) % 24:02d}:{m.group(2)}"


def price_reference(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{0,2})?", t):
        return None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return None
    if abs(value) >= Decimal("100000000"):
        return None
    return value.quantize(Decimal("0.01"))


ODD_TIMES = ["25:15:00", "5:07:00", "24:00:00", "00:00:00", "", "24:60:00", "7h30", "--",
             "123:59:59", "07:5:00", "07:05", " 07:05:00", "07:05:00 ", "29:59:59", None,
             "99999999999999999999:00:00", "07:05:00\n"]
ODD_PRICES = ["4.70", "15,00", " 4.70 ", "", "abc", "R$ 4.70", "4.", ".5", "+4.7", "-0.10",
              "99999999.99", "100000000.00", "4.705", "0004.70", "\t7.50\t", None, "1e3"]


def _collect(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_clock_time_odd_values(spark):
    assert _collect(spark, ODD_TIMES, clock_time) == [clock_reference(v) for v in ODD_TIMES]


def test_service_seconds(spark):
    got = _collect(spark, ["25:15:00", "5:07:30", "--"], service_seconds)
    assert got == [25 * 3600 + 15 * 60, 5 * 3600 + 7 * 60 + 30, None]


def test_parse_price_odd_values(spark):
    assert _collect(spark, ODD_PRICES, parse_price) == [price_reference(v) for v in ODD_PRICES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.from_regex(r"[0-9]{1,3}:[0-9]{1,2}:[0-9]{1,2}", fullmatch=True),
    st.text(alphabet="0123456789:h -", max_size=9)), min_size=1, max_size=30))
def test_clock_time_property(spark, values):
    assert _collect(spark, values, clock_time) == [clock_reference(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.from_regex(r" ?[+-]?[0-9]{1,10}(\.[0-9]{0,3})? ?", fullmatch=True),
    st.text(alphabet="0123456789.,R$ -", max_size=10)), min_size=1, max_size=30))
def test_parse_price_property(spark, values):
    assert _collect(spark, values, parse_price) == [price_reference(v) for v in values]


def test_labels(spark):
    df = spark.createDataFrame(
        [("regular",), ("BRT",), ("700",), ("Frescão",), ("frescao ",), ("noturno",), (None,)], "t string")
    assert [r[0] for r in df.select(line_type_label("t")).collect()] == [
        "Regular", "BRT", "Especial", "Frescão", "frescao ", "noturno", None]
    nums = spark.createDataFrame([(0, 0.0), (999, 7.7), (1539, 7.7), (1234567, 66.7)], "n bigint, p double")
    assert [r[0] for r in nums.select(grouped_count("n")).collect()] == ["0", "999", "1.539", "1.234.567"]
    assert nums.select(count_share_label("n", "p", grouped=True)).collect()[2][0] == "1.539\n(7.7%)"
    prices = spark.createDataFrame([(Decimal("4.70"),), (Decimal("1234.5"),), (None,)], "v decimal(10,2)")
    assert [r[0] for r in prices.select(brl_label("v")).collect()] == ["R$ 4,70", "R$ 1234,50", None]


def test_folded_comparisons(spark):
    df = spark.createDataFrame([("Praça Um",), ("PRACA UM",), ("praca um ",), (None,), ("Praca",)], "s string")
    assert [r[0] for r in df.where(equals_folded("s", "  praça um ")).collect()] == ["Praça Um", "PRACA UM"]
    assert df.where(equals_folded("s", "   ")).count() == 0
    assert [r[0] for r in df.where(startswith_folded("s", "PRAÇA U")).collect()] == [
        "Praça Um", "PRACA UM", "praca um "]


def test_service_clock_keeps_hours_past_midnight(spark):
    from transitlake.functions.times import service_clock
    values = [0, 59, 3600, 25 * 3600 + 15 * 60 + 7, 29 * 3600 + 59 * 60 + 59, None]
    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    expected = [None if v is None else f"{v // 3600}:{v % 3600 // 60:02d}:{v % 60:02d}" for v in values]
    assert [r[0] for r in df.select(service_clock("s")).collect()] == expected

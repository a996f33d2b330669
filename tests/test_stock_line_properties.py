"""Property test: the Spark classifier agrees with a plain statement of the line rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.sources.stock_counts import classify_lines

_DIGITS = re.compile(r"[+-]?[0-9]+")


def expected(line: str):
    """(values, reason) per the rules: drop one trailing CR, four comma fields, spaces trimmed."""
    body = line[:-1] if line.endswith("\r") else line
    fields = body.split(",")
    values = []
    ok = len(fields) == 4
    if ok:
        for i, f in enumerate(fields):
            t = f.strip(" ")
            if i == 3 and t == "":
                values.append(None)
                continue
            if not _DIGITS.fullmatch(t) or not -(2**63) <= int(t) < 2**63:
                ok = False
                break
            values.append(int(t))
    if ok:
        return tuple(values), None
    if body.strip(" ") == "":
        return (None,) * 4, "blank"
    if len(fields) != 4:
        return (None,) * 4, "field_count"
    return (None,) * 4, "bad_value"


field = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.text(alphabet="0123456789+- x.e\r\"", max_size=6),
    st.just(""),
    st.just("9223372036854775808"),
    st.just("-9223372036854775808"),
)
line = st.one_of(
    st.lists(field, min_size=0, max_size=6).map(",".join),
    st.lists(field, min_size=4, max_size=4).map(",".join).map(lambda s: s + "\r"),
    st.text(alphabet=" ,0123456789\r\t", max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=40))
def test_classifier_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n bigint, line string")
    got = {r.n: r for r in classify_lines(df).collect()}
    assert len(got) == len(lines)
    for i, x in enumerate(lines):
        values, reason = expected(x)
        r = got[i]
        assert r.reject_reason == reason, (x, r)
        assert (r.inv_date_sk, r.inv_item_sk, r.inv_warehouse_sk, r.inv_quantity_on_hand) == values, (x, r)

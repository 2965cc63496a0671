"""Random landing lines: the Spark decoder agrees with the plain-Python decoder."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from mercato.sources.json_events import decode_event_lines
from tests.helpers import normalised
from tests.test_decoding import python_decode

# Made-up field values for the test: text with accents, quotes and escapes,
# wrongly typed values, valid and invalid date-times.
text = st.one_of(
    st.text(alphabet=st.sampled_from(list('abcXYZ _-é"\\/') + ["\u0301"]), max_size=12),
    st.sampled_from(["usr_1", "prod_7"]),
)
timestamps = st.sampled_from(
    [
        "2026-03-04T10:00:00Z", "2026-03-04T10:00:00.250+01:00", "2026-03-04T23:59:59.123456-05:30",
        "2026/03/04", "hier 10h", "NaN-NaN", "2026-03-04", "12/03/2026 10:00", "",
    ]
)
values = {
    "timestamp": st.one_of(timestamps, st.none(), st.integers(0, 2_000_000_000)),
    "user_id": st.one_of(text, st.none(), st.integers(0, 99), st.booleans()),
    "user_city": st.one_of(text, st.none()),
    "product_id": st.one_of(text, st.none(), st.integers(0, 99)),
    "product_cat": st.one_of(text, st.none()),
    "seller_id": st.one_of(text, st.none()),
    "action_type": st.one_of(st.sampled_from(["AIME", "VOUT", "ACHAT", "aime", " VOUT", "PARTAGE"]), st.none()),
    "price": st.one_of(
        st.floats(min_value=0, max_value=3000, allow_nan=False), st.integers(0, 3000), st.none(),
        st.sampled_from(["abc", "12,50"]),
    ),
}
events = st.fixed_dictionaries({}, optional=values)


@st.composite
def lines(draw):
    line = json.dumps(draw(events), ensure_ascii=draw(st.booleans()))
    if draw(st.integers(0, 9)) == 0:
        line = line[: draw(st.integers(0, max(0, len(line) - 1)))]
    return line + draw(st.sampled_from(["", " ", "\t"]))


@settings(max_examples=25, deadline=None)
@given(bodies=st.lists(st.lists(lines(), min_size=0, max_size=4), min_size=1, max_size=6))
def test_random_lines_decode_alike(spark, bodies):
    files = [(f"f{i}.json", "\n".join(b)) for i, b in enumerate(bodies)]
    got = decode_event_lines(spark.createDataFrame(files, "file_name string, body string")).collect()
    expected = [r for name, body in files for r in python_decode(name, body)]
    assert normalised(got) == normalised(expected)

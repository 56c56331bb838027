"""Property test: a CSV unload and reload keeps every value (rows generated
by Hypothesis, made up for the test)."""

from __future__ import annotations

import datetime
import decimal
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from granary.sources import loads
from granary.sources.stage import unload

SCHEMA = "id bigint, txt string, amount decimal(38,4), at timestamp_ntz, day date"

# Text as CSV carries it line by line: no line breaks (those need multiLine
# reads) and no NUL, which marks empty unquoted fields.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                      blacklist_characters="\n\r\x00"), max_size=12)
AMOUNT = st.decimals(min_value=-10**9, max_value=10**9, places=4, allow_nan=False,
                     allow_infinity=False)
AT = st.datetimes(min_value=datetime.datetime(1900, 1, 1),
                  max_value=datetime.datetime(2100, 1, 1))
DAY = st.dates(min_value=datetime.date(1900, 1, 1), max_value=datetime.date(2100, 1, 1))
ROW = st.tuples(st.none() | TEXT, st.none() | AMOUNT, st.none() | AT, st.none() | DAY)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=8))
def test_csv_round_trip(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    stage = tempfile.mkdtemp(prefix="granary-prop-")
    unload(df, stage, "rows", "csv")
    back = loads.read_csv(spark, os.path.join(stage, "rows"), df.schema)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted((i, t, None if a is None else decimal.Decimal(a), at, d)
                  for i, t, a, at, d in data)
    assert got == want

"""Messages that are not one complete JSON object, or carry no date, go to the quarantine. All payloads are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tickwise import schemas
from tickwise.operators import messages as M

GOOD = ['{"ticker":"A"}', ' {"ticker":"A"} ', '{"ticker":"A","Date":"2020-01-02"}', '{"ticker":"A","Date":"2020-01-02T23:59:59.5"}',
        '{"ticker":"A","more":{"a":[1]}}', '{"ticker":"A","Adj Close":NaN}']
MALFORMED = ['{"ticker":"A"}]', '{"ticker":"A"}] junk', '{"ticker":"A"}] [1', '{"ticker":"A"},{"ticker":"B"}', '{"ticker":"A"', "", "[]", "1", "null",
             '{"ticker":"A"} x', '{"ticker":"A"},{"_end_of_value":"1"}]']
BAD_DATE = ['{"ticker":"A","Date":"2020-01-02 25:99:99"}', '{"ticker":"A","Date":"2020-01-02\\n"}', '{"ticker":"A","Date":"2020-02-30"}']


@pytest.fixture(scope="module")
def log(spark):
    rows = [(i, dt.datetime(2020, 1, 1), v) for i, v in enumerate(GOOD + MALFORMED + BAD_DATE)]
    return spark.createDataFrame(rows, schemas.TOPIC)


def test_only_whole_objects_are_decoded(log):
    assert {r["offset"] for r in M.decode_quotes(log).collect()} == {*range(len(GOOD)), *range(len(GOOD + MALFORMED), len(GOOD + MALFORMED + BAD_DATE))}


def test_the_quarantine_gives_the_reason(log):
    reasons = {r["offset"]: r["reason"] for r in M.quote_rejects(log).collect()}
    assert reasons == {len(GOOD) + i: "malformed" if i < len(MALFORMED) else "bad_date" for i in range(len(MALFORMED + BAD_DATE))}

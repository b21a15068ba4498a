"""Property tests: the decoder against the Python rules on generated payloads, and the latest-row laws."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.operators import decode, latest
from sensorlake.schemas import ENVELOPE

from . import oracle
from .helpers import bag

FIELDS = ("environmentName", "deviceName", "metric", "value", "timestamp")

# Made-up field values: right and wrong JSON types for every field.
names = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=6)
numbers = st.one_of(
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=True, allow_infinity=True),
)
anything = st.one_of(st.none(), st.booleans(), names, numbers, st.lists(st.integers(), max_size=2),
                     st.dictionaries(st.sampled_from(["a", "b"]), st.integers(), max_size=2))


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["reading", "reading", "reading", "junk", "scalar"]))
    if kind == "junk":
        return draw(st.sampled_from([b"", b"{", b"{oops", b"[1]", b"null", b"\xff\xfe", b"  ", b'{"a":1}']))
    if kind == "scalar":
        return json.dumps(draw(anything)).encode()
    obj = {}
    for f in FIELDS:
        choice = draw(st.sampled_from(["good", "good", "good", "missing", "other"]))
        if choice == "missing":
            continue
        if choice == "other":
            obj[f] = draw(anything)
        elif f in ("value",):
            obj[f] = draw(numbers)
        elif f == "timestamp":
            obj[f] = draw(st.integers(min_value=-(2**63), max_value=2**63 - 1))
        else:
            obj[f] = draw(names)
    if draw(st.booleans()):
        obj["extra"] = draw(anything)
    keys = list(obj)
    order = draw(st.permutations(keys))
    return json.dumps({k: obj[k] for k in order}, ensure_ascii=draw(st.booleans())).encode()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads(), min_size=20, max_size=60))
def test_decoder_agrees_with_rules(spark, batch_of_payloads):
    rows = [(None, p, "t", 0, i, None, 0) for i, p in enumerate(batch_of_payloads)]
    got = {r["offset"]: (r["reason"], *[r[f] for f in FIELDS])
           for r in decode.classify_readings(spark.createDataFrame(rows, ENVELOPE)).collect()}
    for i, p in enumerate(batch_of_payloads):
        reason, obj = oracle.check(p, oracle.READING_SPEC)
        assert got[i][0] == reason, (p, got[i])
        if reason is None:
            expected = (obj["environmentName"], obj["deviceName"], obj["metric"], float(obj["value"]), obj["timestamp"])
            actual = got[i][1:]
            assert actual[:3] == expected[:3] and actual[4] == expected[4], (p, actual)
            v, w = actual[3], expected[3]
            assert (math.isnan(v) and math.isnan(w)) or v == w, (p, v, w)


readings = st.lists(
    st.tuples(st.sampled_from(["e1", "e2"]), st.sampled_from(["d1", "d2", ""]), st.sampled_from(["m"]),
              st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32)),
              st.integers(min_value=0, max_value=5)),
    min_size=1, max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(readings, st.randoms())
def test_latest_ignores_order_duplicates_and_splits(spark, rows, rnd):
    ddl = "environmentName string, deviceName string, metric string, value double, timestamp long"
    shuffled = list(rows) + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    whole = latest.latest_per_series(spark.createDataFrame(rows, ddl)).collect()
    again = latest.latest_per_series(spark.createDataFrame(shuffled, ddl).repartition(3)).collect()
    cut = len(shuffled) // 2
    parts = latest.merge_snapshots(
        latest.latest_per_series(spark.createDataFrame(shuffled[:cut] or rows[:1], ddl)),
        latest.latest_per_series(spark.createDataFrame(shuffled[cut:] or rows[:1], ddl)),
    ).collect()
    expected = oracle.latest([dict(zip(FIELDS, r)) for r in rows])
    assert bag(whole) == bag(again) == bag(parts) == bag((*k, v, t) for k, (t, v) in expected.items())

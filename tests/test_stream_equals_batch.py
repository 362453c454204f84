"""However rows are split into drops, the streamed results equal the batch ones."""

from __future__ import annotations

import math
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hotelpulse.operators import city
from hotelpulse.plans import streams
from hotelpulse.schema import DECLARED_SCHEMA, OBSERVATION_COLUMNS
from hotelpulse.sources.landing import append_landing

# Made-up observations: few cities, dates and ids so groups collide often;
# NULL keys, NULL and NaN temperatures and the empty id all occur.
CITIES = st.sampled_from(["Oslo", "oslo", "Oslo ", None, "Lyon"])
DATES = st.sampled_from(["2024-07-01", "2024-07-02", None])
IDS = st.sampled_from(["1", "2", "3", "", None])
TEMPS = st.one_of(st.none(), st.just(math.nan), st.integers(-300, 400).map(lambda t: t / 10))
ROWS = st.lists(st.tuples(DATES, CITIES, IDS, TEMPS, st.integers(0, 2)), min_size=1, max_size=25)


def _frame(spark, rows):
    out = []
    for date, name, hid, temp, _ in rows:
        values = dict.fromkeys(OBSERVATION_COLUMNS)
        values.update(wthr_date=date, city=name, id=hid, avg_tmpr_c=temp, year="2024", month="07", day="01")
        out.append(tuple(values[c] for c in OBSERVATION_COLUMNS))
    return spark.createDataFrame(out, DECLARED_SCHEMA)


def _canon(rows):
    def c(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(c(v) for v in r) for r in rows), key=repr)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_streamed_city_summary_equals_batch(spark, tmp_path_factory, rows):
    base = str(tmp_path_factory.mktemp(f"prop-{uuid.uuid4().hex[:6]}"))
    landing = f"{base}/landing"
    for drop in range(3):
        part = [r for r in rows if r[4] == drop]
        if part:
            append_landing(_frame(spark, part), landing)
            streamed = streams.stream_city_summary(spark, landing, f"{base}/work", partitions=3)
    batch = city.city_summary(_frame(spark, rows), exact=True)
    assert _canon(streamed.collect()) == _canon(batch.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_streamed_rollup_equals_batch(spark, tmp_path_factory, rows):
    base = str(tmp_path_factory.mktemp(f"prop-{uuid.uuid4().hex[:6]}"))
    landing = f"{base}/landing"
    for drop in range(3):
        part = [r for r in rows if r[4] == drop]
        if part:
            append_landing(_frame(spark, part), landing)
            streamed = streams.stream_city_rollup(spark, landing, f"{base}/work", partitions=3)
    batch = city.city_rollup(_frame(spark, rows)).drop("rows")
    assert _canon(streamed.collect()) == _canon(batch.collect())

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vigil.functions import parse_check_timestamp

UTC = dt.timezone.utc
instants = st.datetimes(min_value=dt.datetime(1971, 1, 2), max_value=dt.datetime(2099, 12, 30))
offsets = st.sampled_from([0, 330, -300, 345, -570, 840, -720, 60])
fractions = st.sampled_from(["", ".1", ".788", ".788115", ".999999999"])
blanks = st.sampled_from(["", " ", "  \t"])


def spellings(moment: dt.datetime, offset: int, fraction: str, pad: str):
    """Texts for one instant, each with the UTC second it must parse to."""
    utc = moment.replace(tzinfo=UTC, microsecond=0)
    local = (utc + dt.timedelta(minutes=offset)).replace(tzinfo=None)
    sign = "+" if offset >= 0 else "-"
    zone = f"{sign}{abs(offset) // 60:02d}:{abs(offset) % 60:02d}"
    naive = utc.replace(tzinfo=None)
    base = local.strftime("%Y-%m-%dT%H:%M:%S")
    return [
        (f"{pad}{base}{fraction}{zone}{pad}", naive),
        (f"{base.replace('T', ' ')}{zone}", naive),
        (f"{naive:%Y-%m-%dT%H:%M:%S}{fraction}Z", naive),
        (f"{naive:%Y-%m-%d %H:%M:%S}{fraction}", naive),
        (f"{naive:%m/%d/%Y %H:%M}", naive.replace(second=0)),
        (f"{naive:%Y%m%d}", naive.replace(hour=0, minute=0, second=0)),
    ]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(instants, offsets, fractions, blanks), min_size=20, max_size=60))
def test_every_accepted_spelling_parses_to_its_utc_second(spark, cases):
    pairs = [p for case in cases for p in spellings(*case)]
    df = spark.createDataFrame([(t,) for t, _ in pairs], "t string")
    got = [r[0] for r in df.select(parse_check_timestamp(F.col("t"))).collect()]
    assert got == [e for _, e in pairs]

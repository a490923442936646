"""The aggregate-based top-1 (used by the streams) agrees with an ORDER BY on random rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from staystar.operators.ranking import best_row_per_key, latest_per_key
from pyspark.sql import functions as F

text = st.one_of(st.none(), st.text(alphabet="abé民 ", max_size=4))
number = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))
rows = st.lists(st.tuples(st.integers(min_value=0, max_value=2), text, text, number, st.booleans()),
                min_size=1, max_size=12)

SPEC = [("scrape_id", "desc_nulls_first"), ("name", "asc_nulls_last"), ("n", "asc_nulls_last"),
        ("flag", "asc_nulls_last")]
COLUMNS = ["k", "scrape_id", "name", "n", "flag"]


@settings(max_examples=25, deadline=None)
@given(rows)
def test_max_wins_key_matches_order_by(spark, data):
    df = spark.createDataFrame(data, "k int, scrape_id string, name string, n int, flag boolean")
    got = sorted(tuple(r) for r in best_row_per_key(df, ["k"], SPEC, COLUMNS).collect())
    order = [F.col("scrape_id").desc_nulls_first(), F.col("name").asc_nulls_last(),
             F.col("n").asc_nulls_last(), F.col("flag").asc_nulls_last()]
    want = sorted(tuple(r) for r in latest_per_key(df, ["k"], order).select(*COLUMNS).collect())
    assert got == want

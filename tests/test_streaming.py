"""Streams over a landing folder of made-up loads: late lines, repeated loads and a restart."""

from __future__ import annotations

import datetime as dt
import uuid

from staystar.session import shared_dir
from staystar.streaming import extracts
from tests.rows import listing_line, listings_df


def land(spark, folder, lines, seq):
    """Write one load as a single file in the landing folder."""
    listings_df(spark, lines).coalesce(1).write.mode("overwrite").parquet(f"{folder}/load-{seq:03d}")


def test_streams_survive_a_restart_and_ignore_repeats(spark):
    base = f"{shared_dir(spark)}/stream-test-{uuid.uuid4().hex[:8]}"
    t1, t2, t3 = dt.datetime(2020, 6, 3), dt.datetime(2020, 7, 3), dt.datetime(2020, 7, 3, 3)
    may = [listing_line("1", "100", "2020-05-10", price="$10.00", landed_at=t1),
           listing_line("2", "100", "2020-05-11", has_availability="f", landed_at=t1)]
    june = [listing_line("1", "200", "2020-06-10", price="$20.00", source_file="06_2020.csv", landed_at=t2),
            # Late line: scraped in May, delivered with June; it beats the stored May row.
            listing_line("2", "101", "2020-05-11", source_file="06_2020.csv", landed_at=t2),
            listing_line("9", "1", "2020-06-01", source_file="13_2020.csv", landed_at=t2)]
    june_again = [tuple(r[:-1]) + (t3,) for r in june]
    clean_root, clean_ckpt = f"{base}/clean", f"{base}/clean_ckpt"
    trend_root, trend_ckpt = f"{base}/pairs", f"{base}/pairs_ckpt"
    latest_root, latest_ckpt = f"{base}/latest", f"{base}/latest_ckpt"
    raw_root, raw_ckpt = f"{base}/raw", f"{base}/raw_ckpt"

    land(spark, f"{base}/landing", may, 1)
    extracts.stream_clean_observations(spark, f"{base}/landing/load-*", clean_root, clean_ckpt)
    land(spark, f"{base}/landing", june, 2)
    land(spark, f"{base}/landing", june_again, 3)

    def run_all():
        glob = f"{base}/landing/load-*"
        return (extracts.stream_clean_observations(spark, glob, clean_root, clean_ckpt),
                extracts.stream_active_listings_trend(spark, glob, trend_root, trend_ckpt),
                extracts.stream_latest_listing_state(spark, glob, latest_root, latest_ckpt),
                extracts.ingest_new_extracts(spark, glob, raw_root, raw_ckpt))

    clean, trend, latest, raw = run_all()
    got = sorted((r.listing_id, r.scraped_date.isoformat(), r.scrape_id) for r in clean.collect())
    assert got == [(1, "2020-05-10", "100"), (1, "2020-06-10", "200"), (2, "2020-05-11", "101")]
    assert [(r.fact_month.month, r.listings, r.active_listings) for r in trend.collect()] == [(5, 2, 2), (6, 1, 1)]
    assert sorted((r.listing_id, r.scrape_id) for r in latest.collect()) == [(1, "200"), (2, "101")]
    assert raw.where("source_file = '06_2020.csv'").count() == 2
    assert {r.landed_at for r in raw.where("source_file = '06_2020.csv'").collect()} == {t3}
    # A second run over the same landing folder changes nothing.
    again = run_all()
    assert sorted(tuple(r) for r in again[0].collect()) == sorted(tuple(r) for r in clean.collect())
    assert [tuple(r) for r in again[1].collect()] == [tuple(r) for r in trend.collect()]

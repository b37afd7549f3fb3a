"""A long playlist in many groups, and pages with much text: what a job moves grows only with its input.

All playlists, ids and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import metrics_of
from mixlens.operators import overlap as ov
from mixlens.operators import snapshots as snap
from mixlens.plans.documents import repeated_tracks, snapshot_churn
from mixlens.schemas import COMPARE_GROUPS, PLAYLIST_DOCS

GROUPS, LONG = 100, 1_000


def _few_rows(df):
    rows, made = metrics_of(df, "numOutputRows")
    assert max(made) < GROUPS * LONG / 10
    return rows


def _counts(spark):
    """One playlist of ``LONG`` artists and a short one that shares two of them."""
    own = [("long", f"a{i}", 2) for i in range(LONG)] + [("short", a, 1) for a in ("a1", "a2", "b")]
    return spark.createDataFrame(own, "playlist_id string, artist string, n bigint")


def _groups(spark, *playlists):
    rows = [(f"g{g}", slot, p) for g in range(GROUPS) for slot, p in enumerate(playlists)]
    return spark.createDataFrame(rows, COMPARE_GROUPS)


def test_groups_with_a_long_playlist_cost_as_much_as_their_shortest(spark):
    slots = ov.group_slots(_groups(spark, "long", "short", "long", "short"))
    rows = _few_rows(ov.intersect_slots(_counts(spark), slots))
    assert sorted(map(tuple, rows)) == sorted((f"g{g}", a, [2, 1, 2, 1]) for g in range(GROUPS) for a in ("a1", "a2"))


def test_two_slots_with_a_long_playlist(spark):
    rows = _few_rows(ov.common_in_first(_counts(spark), _groups(spark, "long", "short", "none"), 2))
    assert sorted(map(tuple, rows)) == sorted((f"g{g}", a, [2, 1]) for g in range(GROUPS) for a in ("a1", "a2"))


def test_shared_artists_are_counted_once_for_equal_groups(spark):
    rows = _few_rows(ov.count_shared(_counts(spark), ov.group_slots(_groups(spark, "long", "long"))))
    assert sorted(map(tuple, rows)) == sorted((f"g{g}", LONG) for g in range(GROUPS))


def test_three_slots_with_a_long_playlist(spark):
    rows = _few_rows(ov.common_in_first(_counts(spark), _groups(spark, "long", "long", "short"), 3))
    assert sorted(map(tuple, rows)) == sorted((f"g{g}", a, [2, 2, 1]) for g in range(GROUPS) for a in ("a1", "a2"))


def test_pairs_look_up_the_smaller_playlist(spark):
    ones = spark.range(GROUPS).selectExpr("concat('s', id) playlist_id", "'a7' artist", "1L n")
    counts = _counts(spark).unionByName(ones)
    pairs = [(f"g{g}", slot, p) for g in range(GROUPS) for slot, p in enumerate(("long", f"s{g}", "none"))]
    rows = _few_rows(ov.pair_overlap(counts, spark.createDataFrame(pairs, COMPARE_GROUPS)))
    want = [(0, 1, 1, LONG, 1 / LONG), (0, 2, 0, LONG, 0.0), (1, 2, 0, 1, 0.0)]
    assert sorted(map(tuple, rows)) == sorted((f"g{g}", *w) for g in range(GROUPS) for w in want)


T0 = dt.datetime(2026, 10, 1)
TEXT = 1_000


def _pages(spark, offsets, snapshot="s", day=0, text=TEXT):
    """Pages of ten tracks with long names; the track at a position is named after its page."""
    item = lambda page, i: {
        "track": {"id": f"{page}-{i}", "name": f"{page}-{i}" * text, "type": "track", "artists": [{"name": f"a{i}", "id": f"a{i}"}]}
    }
    rows = [
        ("P", snapshot, "n", T0 + dt.timedelta(days=day, hours=k), {"offset": at, "items": [item(at, i) for i in range(10)]})
        for k, at in enumerate(offsets)
    ]
    return spark.createDataFrame(rows, PLAYLIST_DOCS)


def test_only_items_of_overlapping_pages_are_compared(spark):
    offsets = [0, 10, 2_005, 1_995, 1_998, 20, 3_995, 30, 4_010]
    want = {}
    for at in offsets:  # later pages win
        want |= {at + i: f"{at}-{i}" for i in range(10)}
    rows, moved = metrics_of(snap.current_items(_pages(spark, offsets, text=1), by_position=True), "shuffleRecordsWritten")
    assert {r.pos: r.track_id for r in rows} == want and len(rows) == len(want)
    assert max(moved) <= 30


def _little_text(df):
    rows, moved = metrics_of(df, "dataSize")
    assert sum(moved) < 10 * 10 * TEXT
    return rows


def test_churn_moves_only_track_ids(spark):
    docs = _pages(spark, range(0, 100, 10)).unionByName(_pages(spark, range(0, 90, 10), "t", day=1))
    (row,) = _little_text(snapshot_churn(docs))
    assert (row.n_added, row.n_removed, row.n_moved, row.n_kept) == (0, 10, 0, 90)


def test_artists_in_order_move_only_names(spark):
    rows = _little_text(snap.current_artist_positions(_pages(spark, range(0, 100, 10))))
    assert sorted((r.pos, r.artist) for r in rows) == [(i, f"a{i % 10}") for i in range(100)]


def test_repeated_tracks_move_only_ids(spark, scratch):
    docs = _pages(spark, [0, 10, 20])
    again = docs.withColumn("tracks", F.struct((F.col("tracks.offset") + 100).alias("offset"), "tracks.items"))
    docs.unionByName(again).write.parquet(f"{scratch}/playlist_docs.parquet")
    rows = _little_text(repeated_tracks(spark, scratch))
    assert len(rows) == 30 and all(r.n == 2 and r.positions[1] - r.positions[0] == 100 for r in rows)

"""A golden overlap report and the edge cases of the playlist rules, on small built inputs.

All playlists, ids and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from mixlens.operators import catalog as cat
from mixlens.operators import generation as gen
from mixlens.operators.overlap import count_artists
from mixlens.operators.snapshots import current_items, usable_entries
from mixlens.plans.documents import snapshot_churn
from mixlens.plans.generation import APPENDED_TRACKS, append_into, create_into
from mixlens.schemas import (
    COMPARE_GROUPS,
    PLAYLIST_DOCS,
    PLAYLIST_REQUESTS,
    STORED_PLAYLISTS,
    TRACK_APPENDS,
    TRACK_CATALOG,
)
from mixlens.sources import read_playlist_docs

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def track(name, artists, type_="track", track_id=None):
    return {
        "track": {
            "id": track_id or f"t_{name}",
            "name": name,
            "type": type_,
            "artists": None if artists is None else [{"name": a, "id": f"id_{a}"} for a in artists],
        }
    }


def docs(spark, playlists):
    """``playlists``: {id: [item, ...]} as one page each, fetched at T0."""
    rows = [
        (pid, f"s_{pid}", f"name {pid}", T0, {"offset": 0, "items": items})
        for pid, items in playlists.items()
    ]
    return spark.createDataFrame(rows, PLAYLIST_DOCS)


def groups(spark, gid, pids):
    return spark.createDataFrame([(gid, i, p) for i, p in enumerate(pids)], COMPARE_GROUPS)


GOLDEN = [
    ("TINI", 1, 2, 1),
    ("Marc Segu?", 1, 1, 1),
    ("Nathy Peluso", 1, 1, 1),
    ("Justin Quiles", 1, 1, 2),
    ("Aitana", 1, 1, 1),
    ("C. Tangana", 1, 1, 1),
    ("Rauw Alejandro", 1, 1, 4),
    ("Sebastian Yatra", 1, 2, 2),
    ("Only One", 3, 0, 0),
    ("Only Two", 1, 1, 0),
    ("tini", 0, 1, 1),
]


def test_guests_case_and_blanks(spark):
    d = docs(spark, {"P": [track("a", ["X", "Y"]), track("b", ["x"]), track("c", ["X "]), track("d", ["X"])]})
    got = {(r.artist, r.n) for r in count_artists(usable_entries(d)).collect()}
    assert got == {("X", 2), ("x", 1), ("X ", 1)}


def test_reject_reasons_keep_positions(spark):
    items = [
        track("ok0", ["X"]),
        {"track": None},
        track("ep", None, type_="episode"),
        track("none", []),
        {"track": {"id": "t_n", "name": "n", "type": "track", "artists": [{"name": None, "id": "i"}]}},
        track("ok5", ["Y"]),
    ]
    got = {r.pos: r.reason for r in current_items(docs(spark, {"P": items}), by_position=True).collect()}
    assert got == {0: None, 1: "null_track", 2: "not_a_track", 3: "no_artist", 4: "no_artist", 5: None}


def test_malformed_json_and_missing_path_fail(spark, scratch):
    path = os.path.join(scratch, "docs.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"id": "P", "snapshot_id": "s", "name": "n", "fetched_at": "2026-10-01T12:00:00Z", "tracks": {"offset": 0, "items": []}}\n')
        f.write('{"id": "Q", "snapshot_id": "s", "na\n')  # made-up truncated line
    with pytest.raises(Exception):
        read_playlist_docs(spark, path, "json").collect()
    with pytest.raises(Exception):
        read_playlist_docs(spark, os.path.join(scratch, "missing"), "json").collect()


def test_top_ten_breaks_ties_by_track_id(spark):
    rows = [("A", "SE", f"t{i:02d}", 100 - i, f"n{i}", T0) for i in range(9)]
    rows += [("A", "SE", "t_b", 50, "b", T0), ("A", "SE", "t_a", 50, "a", T0), ("A", "SE", "t_c", 50, "c", T0)]
    rows += [("B", "SE", f"u{i}", 10, "x", T0) for i in range(3)]
    top = cat.top_tracks(cat.clean_catalog(spark.createDataFrame(rows, TRACK_CATALOG)))
    got = {(r.artist_id, r.track_rank): r.track_id for r in top.collect()}
    assert len([k for k in got if k[0] == "A"]) == 10 and got[("A", 10)] == "t_a"
    assert len([k for k in got if k[0] == "B"]) == 3


def test_concatenated_lists_keep_repeats(spark):
    seeds = spark.createDataFrame([("P", 0, "a1"), ("P", 1, "a2")], "playlist_id string, slot bigint, artist_id string")
    top = spark.createDataFrame(
        [("a1", "SE", 1, "t1"), ("a1", "SE", 2, "t2"), ("a2", "SE", 1, "t2"), ("a2", "SE", 2, "t3")],
        "artist_id string, market string, track_rank bigint, track_id string",
    )
    got = [(r.pos, r.track_id) for r in gen.concat_lists(seeds, top).orderBy("pos").collect()]
    assert got == [(0, "t1"), (1, "t2"), (2, "t2"), (3, "t3")]


def _store(spark, folder, tracks):
    spark.createDataFrame(
        [("P", "o", "p", None, False, T0)], STORED_PLAYLISTS
    ).write.parquet(f"{folder}/stored_playlists")
    spark.createDataFrame(
        [("P", i, f"t{i}", T0, None, None) for i in range(tracks)], APPENDED_TRACKS
    ).write.parquet(f"{folder}/stored_tracks")


def test_appends_continue_positions_and_skip_unknown(spark, scratch):
    _store(spark, scratch, 3)
    appends = spark.createDataFrame(
        [(1, "b1", "P", 0, "x", T0), (2, "b1", "P", 1, "y", T0), (3, "b2", "NOPE", 0, "z", T0)], TRACK_APPENDS
    )
    got = {r.append_id: (r.pos, r.status) for r in append_into(spark, appends, scratch).collect()}
    assert got == {1: (3, "added"), 2: (4, "added"), 3: (None, "unknown_playlist")}
    stored = spark.read.parquet(f"{scratch}/stored_tracks")
    assert stored.count() == 5 and stored.where(F.col("playlist_id") == "NOPE").count() == 0
    again = {r.append_id: r.pos for r in append_into(spark, appends, scratch).collect()}
    assert again[1] == 3 and again[2] == 4
    assert spark.read.parquet(f"{scratch}/stored_tracks").count() == 5


def test_creating_twice_stores_once(spark, scratch):
    _store(spark, scratch, 0)
    requests = spark.createDataFrame([(1, "Q", "o", "new", None, None, T0)], PLAYLIST_REQUESTS)
    first = {r.playlist_id: r.status for r in create_into(spark, requests, scratch).collect()}
    second = {r.playlist_id: r.status for r in create_into(spark, requests, scratch).collect()}
    assert first == {"Q": "created"} and second == {"Q": "exists"}
    stored = spark.read.parquet(f"{scratch}/stored_playlists").where(F.col("playlist_id") == "Q")
    assert [(r.is_public) for r in stored.collect()] == [False]


def _churn_by_hand(pages):
    """Brute-force churn: ``pages`` is a list of (playlist, snapshot, fetched_at, offset, track ids)."""
    snaps = {}
    for pid, sid, t, _, _ in pages:
        snaps[(pid, sid)] = max(snaps.get((pid, sid), t), t)
    order = {}
    for (pid, sid), t in snaps.items():
        order.setdefault(pid, []).append((t, sid))
    firsts = {}
    for pid, sid, t, off, ids in pages:
        for i, tid in enumerate(ids):
            if tid is not None:
                key = (pid, sid)
                firsts.setdefault(key, {})
                firsts[key][tid] = min(firsts[key].get(tid, off + i), off + i)
    out = set()
    for pid, seq in order.items():
        seq.sort()
        for k in range(1, len(seq)):
            old, new = firsts.get((pid, seq[k - 1][1]), {}), firsts.get((pid, seq[k][1]), {})
            both = old.keys() & new.keys()
            out.add((
                pid, seq[k - 1][1], seq[k][1], k + 1,
                len(new.keys() - old.keys()), len(old.keys() - new.keys()),
                sum(old[x] != new[x] for x in both), sum(old[x] == new[x] for x in both),
            ))
    return out


def test_churn_over_every_consecutive_snapshot_pair(spark):
    t = [T0 + dt.timedelta(days=d) for d in range(4)]
    # Made-up history: a move, a repeated track, a two-page snapshot, an emptied
    # snapshot, an item without an id, and two snapshots fetched at one instant.
    pages = [
        ("P", "s1", t[0], 0, ["a", "b", "c"]),
        ("P", "s2", t[1], 0, ["b", "a", "a"]),
        ("P", "s2", t[1], 3, ["d", None]),
        ("P", "s3", t[2], 0, []),
        ("P", "s4", t[3], 0, ["a"]),
        ("Q", "x", t[0], 0, ["z"]),
        ("Q", "w", t[0], 0, ["z", "y"]),
        ("R", "only", t[0], 0, ["r"]),
    ]

    def item(tid):
        return {"track": {"id": tid, "name": "n", "type": "track", "artists": [{"name": "A", "id": "i"}]}}

    rows = [(pid, sid, "mix", ts, {"offset": off, "items": [item(x) for x in ids]}) for pid, sid, ts, off, ids in pages]
    got = snapshot_churn(spark.createDataFrame(rows, PLAYLIST_DOCS))
    assert {tuple(r) for r in got.collect()} == _churn_by_hand(pages)
    assert got.columns == [
        "playlist_id", "old_snapshot", "new_snapshot", "new_seq", "n_added", "n_removed", "n_moved", "n_kept"
    ]

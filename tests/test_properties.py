"""Laws of the counting and overlap operators on generated playlists."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mixlens.operators import overlap as ov
from mixlens.schemas import COMPARE_GROUPS

NAMES = st.sampled_from(["A", "a", "A ", "B", "Sigur Rós", "", "C"])
PLAYLISTS = st.lists(st.lists(NAMES, max_size=12), min_size=3, max_size=5)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _names(spark, playlists):
    rows = [(f"p{i}", name) for i, names in enumerate(playlists) for name in names]
    return spark.createDataFrame(rows, "playlist_id string, artist string")


def _groups(spark, pids):
    return spark.createDataFrame([("g", i, p) for i, p in enumerate(pids)], COMPARE_GROUPS)


@FAST
@given(PLAYLISTS)
def test_counts_sum_to_entries(spark, playlists):
    counts = ov.count_artists(_names(spark, playlists)).collect()
    for i, names in enumerate(playlists):
        assert sum(r.n for r in counts if r.playlist_id == f"p{i}") == len(names)


@FAST
@given(PLAYLISTS)
def test_three_way_overlap_equals_chained_joins(spark, playlists):
    counts = ov.count_artists(_names(spark, playlists))
    got = {(r.artist, tuple(r.counts)) for r in ov.intersect_slots(counts, _groups(spark, ["p0", "p1", "p2"])).collect()}
    per = [{} for _ in range(3)]
    for i in range(3):
        for name in playlists[i]:
            per[i][name] = per[i].get(name, 0) + 1
    want = {(a, (per[0][a], per[1][a], per[2][a])) for a in per[0] if a in per[1] and a in per[2]}
    assert got == want


@FAST
@given(PLAYLISTS)
def test_adding_a_playlist_never_enlarges_the_overlap(spark, playlists):
    counts = ov.count_artists(_names(spark, playlists))
    three = {r.artist for r in ov.intersect_slots(counts, _groups(spark, ["p0", "p1", "p2"])).collect()}
    more = {
        r.artist
        for r in ov.intersect_slots(counts, _groups(spark, [f"p{i}" for i in range(len(playlists))])).collect()
    }
    assert more <= three


@FAST
@given(PLAYLISTS)
def test_overlap_does_not_depend_on_partitioning(spark, playlists):
    names = _names(spark, playlists)
    groups = _groups(spark, ["p0", "p1", "p2"])
    one = ov.intersect_slots(ov.count_artists(names.coalesce(1)), groups).collect()
    many = ov.intersect_slots(ov.count_artists(names.repartition(7)), groups).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))

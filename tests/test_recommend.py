"""Artist pairs, recommendations and damaged names on small and invented playlists."""

from __future__ import annotations

import itertools
import random
from mixlens.operators.damaged import possible_names


def _rows(spark, sets):
    return spark.createDataFrame([(k, m) for k, own in sets.items() for m in own], "playlist_id string, artist string")


def _check_ranks(rows, sets, n_artists, k=10):
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r.playlist_id, []).append((r["rank"], r.artist))
    for p, own in sets.items():
        some = got.get(p, [])
        assert [rank for rank, _ in some] == list(range(1, min(k, n_artists - len(own)) + 1))
        assert len({a for _, a in some} - set(own)) == len(some)


def test_lost_characters_match_only_what_was_lost(spark):
    names = ["José Mía", "Jose Mia", "José", "Jose", "José ", "Jo?é", "Ñ😀", "Ñx", "ÑÉ", None]
    texts = ["Jos? M?a", "Jos?", "Jo?é", "Jo??", "??", "Ñ?", "?", "Jos? M?A"]
    got = possible_names(
        spark.createDataFrame([(t,) for t in texts], "t string"), "t", spark.createDataFrame([(n,) for n in names], "n string"), "n"
    )
    assert {r.t: r.matches for r in got.collect()} == {
        "Jos? M?a": ["José Mía"],
        "Jos?": ["José"],
        "Jo?é": ["Jo?é"],
        "Jo??": ["Jo?é"],
        "??": ["ÑÉ", "Ñ😀"],
        "Ñ?": ["ÑÉ", "Ñ😀"],
    }
    # Joined on what can't be lost, never every text with every name.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan

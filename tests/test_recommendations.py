"""Recommended songs for made-up listeners with a known taste."""

import random
from collections import defaultdict

from playmart.operators.recommendations import recommend_songs


def test_recommendations_stay_within_a_group_of_similar_taste(spark):
    pick = random.Random(3)
    heard = {50 * g + n: {f"{g}-{s}" for s in pick.sample(range(40), 20)} for g in range(4) for n in range(50)}
    plays = [(user, song) for user, songs in heard.items() for song in songs]
    found = defaultdict(dict)
    for row in recommend_songs(spark.createDataFrame(plays * 2 + [(None, "0-1"), (1, None)], "user_id int, song_id string")).collect():
        found[row.user_id][row.rank] = row.song_id
    assert found.keys() == heard.keys()
    for user, songs in found.items():
        assert sorted(songs) == list(range(1, 11)) and len(set(songs.values())) == 10
        assert heard[user].isdisjoint(songs.values())
    inside = sum(song.startswith(f"{user // 50}-") for user, songs in found.items() for song in songs.values())
    assert inside >= 0.9 * 2000


def test_listeners_who_know_nearly_all_songs_get_the_rest(spark):
    plays = [(1, f"s{n:02}") for n in range(12)] + [(2, f"s{n:02}") for n in range(9)] + [(3, "s11")]
    found = recommend_songs(spark.createDataFrame(plays, "user_id int, song_id string"), tastes=2).collect()
    songs = {user: sorted(row.song_id for row in found if row.user_id == user) for user in (1, 2, 3)}
    assert songs[1] == [] and songs[2] == ["s09", "s10", "s11"] and len(songs[3]) == 10 and "s11" not in songs[3]
    assert recommend_songs(spark.createDataFrame([], "user_id int, song_id string")).count() == 0


def test_fewer_listeners_than_tastes(spark):
    plays = [(user, f"s{(user * 7 + n) % 30:02}") for user in range(12) for n in range(10)]
    found = recommend_songs(spark.createDataFrame(plays, "user_id int, song_id string")).collect()
    assert len(found) == 120 and not set(plays) & {(row.user_id, row.song_id) for row in found}

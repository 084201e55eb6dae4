"""Loading JSON files from nested folders. All records here are made up for the test."""

import json

import pytest

from playmart.plans import etl
from playmart.plans.warehouse import Warehouse
from playmart.sources.tables import read_table

SONG = {
    "num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None, "artist_location": "Here",
    "artist_name": "A Band", "song_id": "SO1", "title": "A Song", "duration": 186.9, "year": 1968,
}


@pytest.fixture
def folders(spark, small_dir, tmp_path):
    paths = [r.json_path for r in read_table(spark, small_dir, "event_paths").orderBy("ordinal").collect()]
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": paths}, indent=1))
    for i, folder in enumerate(["logs/2018/11", "logs/2018/12/late"]):
        (tmp_path / folder).mkdir(parents=True)
        events = [{"artist": "A Band", "song": "A Song", "page": "NextSong", "userId": str(i), "ts": 1541000000000 + n} for n in range(2)]
        (tmp_path / folder / "events.json").write_text("\r\n".join(map(json.dumps, events)) + "\n\n")
    for folder in ("songs/A/B", "songs/C"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "song.json").write_text(json.dumps(SONG | {"song_id": folder}, indent=2))
    return tmp_path


def test_files_at_any_depth_are_staged(spark, folders):
    warehouse = Warehouse.fresh(spark, "files")
    warehouse.reset()
    etl.load_json_files(warehouse, f"{folders}/logs", f"{folders}/paths.json", f"{folders}/songs")
    events = warehouse.table("staging_events").select("artist", "song", "page", "userId", "ts", "auth").collect()
    assert sorted(map(tuple, events), key=str) == sorted(
        (("A Band", "A Song", "NextSong", user, 1541000000000 + n, None) for user in (0, 1) for n in range(2)), key=str
    )
    songs = warehouse.table("staging_songs").select("song_id", "title", "artist_name", "year").collect()
    assert sorted(map(tuple, songs)) == [(f, "A Song", "A Band", 1968) for f in ("songs/A/B", "songs/C")]


def test_a_bad_file_abandons_the_load(spark, folders):
    (folders / "songs/C/bad.json").write_text("{not json")
    warehouse = Warehouse.fresh(spark, "bad_files")
    warehouse.reset()
    with pytest.raises(etl.LoadRejected):
        etl.load_json_files(warehouse, f"{folders}/logs", f"{folders}/paths.json", f"{folders}/songs")
    assert warehouse.table("staging_songs").count() == 0

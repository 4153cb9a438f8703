"""Round snapshots, resume and versioned publishing."""

import os

from graphloom import storage
from graphloom.sources import tables


def test_latest_ignores_an_interrupted_write(spark, tmp_path):
    folder = str(tmp_path / "rounds")
    store = storage.RoundStore(spark, folder, keep=None)
    store.save(spark.range(3), 0)
    store.save(spark.range(5), 1)
    # A folder for a later round without the success marker, as a stopped write leaves it.
    os.makedirs(os.path.join(folder, "step=000002.deadbeef"))
    step, df = storage.RoundStore(spark, folder).latest()
    assert step == 1 and df.count() == 5


def test_prune_keeps_the_newest_and_only_its_own(spark, tmp_path):
    folder = str(tmp_path / "rounds")
    earlier = storage.RoundStore(spark, folder, keep=None)
    earlier.save(spark.range(1), 0)
    store = storage.RoundStore(spark, folder, keep=2)
    for step in range(1, 5):
        store.save(spark.range(step), step)
    assert sorted(store.completed_steps()) == [0, 3, 4]


def test_publish_replaces_what_readers_see(spark, tmp_path):
    folder = str(tmp_path / "out")
    first = tables.publish_table(spark, spark.range(2), folder, "t")
    second = tables.publish_table(spark, spark.range(7), folder, "t")
    assert first != second and os.path.isdir(first.replace("file:", ""))
    assert tables.read_published(spark, folder, "t").count() == 7

"""Tables kept by streams: merged in levels, whole after a crash, and read from few blocks."""

import os

import pytest

from rivulet.streaming import levels
from rivulet.streaming.io import latest_rows
from rivulet.streaming.levels import add_batch, blocks_of, read_levels, whole_blocks


def test_blocks_hold_every_batch_once():
    for batches in range(700):
        blocks = blocks_of(batches, 3)
        assert [end - 3 ** level for level, end in blocks] == [0, *(end for _, end in blocks)][:-1] if blocks else batches == 0
        assert not blocks or blocks[-1][1] == batches
    assert len(blocks_of(100)) <= 3 * 7


@pytest.fixture()
def table(spark, tmp_path):
    base = f"{tmp_path}/table"

    def write(batch):  # each batch changes its own key and a common one
        rows = spark.createDataFrame([(f"k{batch}", batch, batch), ("all", batch, batch)], "key string, value int, _batch int")
        add_batch(rows.coalesce(1), base, batch, latest_rows(["key"]), fan=3)

    def read():
        rows = read_levels(spark, base, latest_rows(["key"]), "key string, value int, _batch int", fan=3)
        return {r["key"]: r["value"] for r in rows.collect()}

    return base, write, read


def test_many_batches_are_read_from_few_blocks(spark, table):
    base, write, read = table
    assert read() == {}
    for batch in range(28):
        write(batch)
    assert read() == {**{f"k{b}": b for b in range(28)}, "all": 27}
    assert len(whole_blocks(spark, base, fan=3)) == 2


def test_a_crash_while_merging_loses_nothing(spark, table, monkeypatch):
    base, write, read = table
    for batch in range(8):
        write(batch)
    before = read()

    def crash(*_):
        raise OSError("the folder can't be written")

    merged = levels.block_path(base, 1, 9)
    with monkeypatch.context() as patch:
        patch.setattr(levels, "block_path", lambda b, level, end: crash() if level == 2 else f"{b}/level-{level}/{end}")
        with pytest.raises(OSError):
            write(8)
    assert os.path.exists(merged)
    assert read() == before  # the batches up to the last whole one
    write(8)  # the stream repeats the batch
    assert read() == {**before, "k8": 8, "all": 8}

"""Tests for upserts whose key count exceeds the broadcast limit."""

from tillworks.operators import joins
from tillworks.sources.keyed_table import KeyedTable


def test_read_after_large_upserts_avoids_shuffle(
    spark, shuffled_joins, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step, end in ((1, 3000), (3, 3500), (7, 4000)):
        keys_df = spark.range(0, end, step, 2)
        table.upsert(
            keys_df.selectExpr("id AS key", f"explode(array({step}, {step})) AS step")
        )
        expected |= dict.fromkeys(range(0, end, step), step)
    stored_df = table.read()
    stored_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(map(tuple, stored_df.collect())) == sorted([*expected.items()] * 2)

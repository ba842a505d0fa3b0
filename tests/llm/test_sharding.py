"""Sharding: every place is taken once, and the shuffle is the same on any layout."""

from __future__ import annotations

import pytest

from riskflow.llm.sharding import assign_shards


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 5, 7, 10, 101, 1000])
def test_places_are_a_permutation(spark, rows):
    docs = spark.range(rows).selectExpr("id", "id % 3 AS slot", "CAST(NULL AS STRING) AS note")
    placed = assign_shards(docs, "id", 4)
    assert placed.columns == ["id", "note", "shard", "slot"]
    assert sorted(r.slot * 4 + r.shard for r in placed.collect()) == list(range(rows))


def test_same_places_on_another_layout_and_others_for_another_seed(spark):
    places = lambda df, seed: {r.id: (r.shard, r.slot) for r in assign_shards(df, "id", 7, seed).collect()}
    docs = spark.range(500)
    assert places(docs, 1) == places(docs.repartition(13), 1) != places(docs, 2)


def test_repeated_rows_and_nulls_get_places_of_their_own(spark):
    docs = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "id long")
    assert len({(r.shard, r.slot) for r in assign_shards(docs, "id", 2).collect()}) == 5

"""Runs that build on each other: keys, histories and appended tables stay true."""

from __future__ import annotations

import datetime as dt
import re
import threading
import time

import pytest

from riskflow.__main__ import main
from riskflow.operators.dimensions import latest_load, scd2_apply, scd2_initial
from riskflow.operators.keys import carry_keys
from riskflow.sources.tables import TableStore


@pytest.mark.parametrize("in_catalog", [False, True])
def test_appends_to_a_partitioned_table_keep_every_row_and_type(spark, tmp_path, in_catalog):
    store = TableStore(spark, **({"namespace": "riskflow_parts"} if in_catalog else {"root": str(tmp_path)}))
    rows = [(1, "007", "x"), (2, "7", "y"), (3, None, "z"), (4, "1e3", None)]
    df = spark.createDataFrame(rows, "id int, code string, note string")
    store.overwrite(df, "t", partition_by=["code"])
    for _ in range(2):
        store.append(df.select("note", "code", "id"), "t")
    back = store.append(df.limit(0), "t").select("id", "code", "note")
    assert dict(back.dtypes) == dict(df.dtypes)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows * 3, key=str)
    if not in_catalog:
        assert store.read("t").columns == df.columns
    assert store.overwrite(df, "t", partition_by=["note"]).count() == 4
    assert store.append(df, "new", partition_by=["code"]).where("code = '007'").count() == 1


def test_keys_after_a_policy_went_missing(spark):
    load = lambda *rows: spark.createDataFrame(list(rows), "ID long, car string")
    keys_of = lambda keyed: {r.car: r.k for r in keyed.collect()}
    keyed, known = carry_keys(load((1, "a"), (1, "b"), (2, "c")), None, "k", "ID")
    first = keys_of(keyed)
    keyed, known = carry_keys(load((1, "a"), (2, "c")), known, "k", "ID")  # b is missing
    keyed, known = carry_keys(load((1, "a2"), (2, "c")), known, "k", "ID")  # a changes
    assert keys_of(keyed) == {"a2": first["a"], "c": first["c"]}
    keyed, known = carry_keys(load((1, "a2"), (1, "new"), (2, "c")), known, "k", "ID")  # a new one doesn't take b's key
    assert keys_of(keyed)["new"] > max(first.values())
    keyed, _ = carry_keys(load((1, "a2"), (1, "b"), (2, "c")), known, "k", "ID")  # b returns
    assert keys_of(keyed)["b"] == first["b"]


def test_a_corrected_load_replaces_what_the_first_one_opened(spark):
    load = lambda *rows: spark.createDataFrame(list(rows), "key int, row_hash string")
    history = scd2_initial(load((1, "a"), (2, "x")), ["key"], "2026-03-01")
    history = scd2_apply(history, load((1, "b"), (2, "x")), ["key"], "2026-03-02")
    history = spark.createDataFrame(history.collect(), history.schema)  # stored between loads, as in a nightly run
    history = scd2_apply(history, load((1, "c"), (2, "x"), (3, "n")), ["key"], "2026-03-02")
    rows = sorted((r.key, r.version, r.row_hash, r.is_current) for r in history.collect())
    assert rows == [(1, 1, "a", False), (1, 2, "c", True), (2, 1, "x", True), (3, 1, "n", True)]
    assert history.where("effective_end <= effective_start").count() == 0
    assert latest_load(history) == dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    assert latest_load(history.limit(0)) is None


def test_the_command_line_passes_the_run_time_on(sample_dir, spark, capsys):
    main(["current_claims", sample_dir, "--as-of", "2020-02-29T02:00", "--show", "3"])
    assert re.search("2019-1[12]|2020-0[12]", capsys.readouterr().out)
    with pytest.raises(SystemExit):
        main(["parse_money_columns", sample_dir, "--as-of", "2020-02-29"])

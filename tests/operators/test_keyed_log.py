from random import Random

from tests.helpers import assert_rows_equal, make_df
from tillhouse.operators import keyed_log
from tillhouse.operators.keyed_log import KeyedLog

ROW_SCHEMA = "key long, value long"


def test_upserts_and_deletes_match_dict_across_compactions(spark, lake, monkeypatch):
    monkeypatch.setattr(keyed_log, "MAX_WRITES", 3)
    table = lake.table("state", "example")
    rng = Random(0)
    expected = {key: rng.getrandbits(60) for key in range(20_000)}
    table.replace(make_df(spark, ROW_SCHEMA, expected.items()))
    for step in range(6):
        deleted_key, *upserted_keys = rng.sample(range(5), 3)
        updates_df = make_df(spark, ROW_SCHEMA, [(key, step) for key in upserted_keys])
        KeyedLog(table, "key").put(
            updates_df,
            clear=make_df(spark, "key long", zip([deleted_key, upserted_keys[0]])),
        )
        expected.pop(deleted_key, None)
        expected |= dict.fromkeys(upserted_keys, step)
        assert_rows_equal(table.read(), expected.items())
    assert len(table.folders()) <= 3


def test_lookup_skips_files_without_matching_keys(spark, lake, monkeypatch, configure):
    monkeypatch.setattr(keyed_log, "MAX_WRITES", 1)
    configure({"spark.sql.adaptive.enabled": "false"})
    log = KeyedLog(lake.table("state", "example"), "id")
    for start in (0, 4000):
        log.put(spark.range(start, start + 4000))
    result_df = log.rows_for(spark.range(7, 8))
    assert_rows_equal(result_df, [(7,)])
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 8000 / 4

"""The end-to-end refresh: tables as declared, equal to the in-memory jobs, rerunnable."""

from __future__ import annotations

import os

from compare import counted
from eventmart import queries
from eventmart.plans import refresh
from eventmart.session import new_run_dir
from eventmart.sources.tables import SPECS, Warehouse, read_bronze, read_table


def test_refresh_is_rerunnable_and_matches_jobs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    wh = Warehouse(new_run_dir(spark, "refresh-test"))
    b = read_bronze(spark, folder)
    first, answers = refresh.full_refresh(spark, b, wh)
    first_rows = counted(first.collect())
    tables = {t: counted(read_table(spark, wh, t).collect()) for t in refresh.WRITTEN_TABLES}
    second, _ = refresh.full_refresh(spark, b, wh)
    assert counted(second.collect()) == first_rows
    for t in refresh.WRITTEN_TABLES:
        df = read_table(spark, wh, t)
        assert df.schema.fieldNames() == SPECS[t].schema.fieldNames()
        assert counted(df.collect()) == tables[t]
    assert tables["silver_events"] == counted(queries.silver_events(spark, folder).collect())
    assert tables["gold_episode_daily"] == counted(queries.gold_episode_daily(spark, folder).collect())
    assert counted(answers.top_episodes.collect()) == counted(
        queries.top_episodes_last_7_days(spark, folder).collect()
    )
    assert answers.super_listeners.collect()[0][0] == queries.super_listeners_count(spark, folder).collect()[0][0]

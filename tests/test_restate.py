"""Late transactions: the restated stores equal a backfill over all rows."""

from chainmart.operators import scoring_sql
from chainmart.operators.activity_sql import MINUTE_ACTIVITY_SQL
from chainmart.plans import batch, daily, restate
from chainmart.session import new_run_dir
from chainmart.sources import tables as src
from tests.conftest import duck_for

ON_TIME = "ingested_at < date_trunc('day', block_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' + INTERVAL 25 HOUR"
DAYS_SQL = f"""WITH {scoring_sql.PREDICTION_CTE}
SELECT f.day, f.volume_usd, p.predict_result FROM (SELECT CAST(block_timestamp AS DATE) AS day, volume_usd FROM features) f
LEFT JOIN predictions p ON CAST(p.block_timestamp AS DATE) = f.day + 1"""


def test_restated_days_match_sql_before_and_after(spark, base_dir):
    con = duck_for(base_dir)
    late = dict(con.execute(f"""SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE), count(DISTINCT tx_hash) FILTER (NOT ({ON_TIME}))
                                FROM chain_transactions GROUP BY 1""").fetchall())
    after = {d: v for d, *v in con.execute(DAYS_SQL).fetchall()}
    minutes = set(con.execute(MINUTE_ACTIVITY_SQL).fetchall())
    con.execute(f"CREATE TABLE timely AS SELECT * FROM chain_transactions WHERE {ON_TIME}")
    con.execute("CREATE OR REPLACE VIEW chain_transactions AS SELECT * FROM timely")
    before = {d: v for d, *v in con.execute(DAYS_SQL).fetchall()}
    changed = [r[1].date() for r in minutes - set(con.execute(MINUTE_ACTIVITY_SQL).fetchall())]

    stores = daily.DailyStores(spark, new_run_dir(spark, "t-restate"))
    tx = src.chain_transactions(spark, base_dir)
    daily.seed_stores(spark, base_dir, tx.where(~restate.is_late(restate.dt.timedelta(hours=1))), stores)
    ids = {r.block_timestamp: r.model_input_id for r in stores.features.read().collect()}
    got = {r.day: r for r in restate.run_restate_late_transactions(spark, base_dir, stores=stores).collect()}
    assert got.keys() == late.keys() and sum(late.values()) > 0
    near = lambda a, b, by: a is b is None or abs(a - b) <= by
    for day, r in got.items():
        assert (r.late_tx, r.changed_minutes) == (late[day], changed.count(day))
        for volume, score, want in ((r.volume_usd_before, r.predict_before, before), (r.volume_usd, r.predict_result, after)):
            assert near(volume, want.get(day, [None])[0], 1e-12) and near(score, want.get(day, [None] * 2)[1], 1.1e-8)
    assert any(r.predict_before != r.predict_result for r in got.values())

    now = {r.block_timestamp: r.model_input_id for r in stores.features.read().collect()}
    assert ids.items() <= now.items() and len(set(now.values())) == len(now)
    whole = batch.minutes(spark, base_dir)
    assert stores.minutes.read().exceptAll(whole).isEmpty() and whole.exceptAll(stores.minutes.read()).isEmpty()
    again = restate.run_restate_late_transactions(spark, base_dir, stores=stores).collect()
    assert all(r.changed_minutes == 0 and (r.volume_usd_before, r.predict_before) == (r.volume_usd, r.predict_result) for r in again)

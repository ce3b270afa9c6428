"""Run-log reports on made-up task attempts."""

import datetime as dt

from tillroll.operators import profiling
from tillroll.specs import RAW_SCHEMAS

T = dt.datetime(2024, 1, 1, 1, 0)


def _log(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        row = dict(run_id=i, pipeline_name="daily", source_system="SQLSERVER", source_table="s", target_table="t",
                   load_type="FULL", batch_id="b1", rows_read=1, rows_written=1, rows_rejected=None,
                   start_timestamp=T, end_timestamp=T, status="SUCCESS", error_message=None, created_timestamp=T)
        row.update(r)
        full.append(tuple(row[f.name] for f in RAW_SCHEMAS["etl_run_history"].fields))
    return spark.createDataFrame(full, RAW_SCHEMAS["etl_run_history"])


def test_failed_task_report(spark):
    hour = dt.timedelta(hours=1)
    # Made-up tracebacks; the last one ends with blank lines.
    log = _log(spark, [
        dict(target_table="a", status="FAILED", start_timestamp=T, error_message="Traceback\n  x\nKeyError: 1"),
        dict(target_table="a", status="FAILED", start_timestamp=T + hour,
             error_message="Traceback\n  y\n  ValueError: late \n\n  \n"),
        dict(target_table="a", status="SUCCESS", start_timestamp=T + 2 * hour),
        dict(target_table="b", status="SUCCESS", start_timestamp=T),
        dict(target_table="b", status="FAILED", start_timestamp=T + hour, error_message=None, end_timestamp=None),
        dict(target_table="c", status="RUNNING", start_timestamp=T),
    ])
    got = {r.target_table: r for r in profiling.failed_task_report(log).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].failures, got["a"].last_failed_at, got["a"].recovered, got["a"].error_tail) == (
        2, T + hour, True, "ValueError: late")
    assert (got["b"].failures, got["b"].recovered, got["b"].error_tail) == (1, False, None)


def test_load_history_orders_newest_first(spark):
    log = _log(spark, [
        dict(target_table="a", start_timestamp=T), dict(target_table="a", start_timestamp=T),
        dict(target_table="a", start_timestamp=T - dt.timedelta(days=1)),
        dict(target_table="a", status="FAILED", start_timestamp=T + dt.timedelta(days=1)),
    ])
    rows = sorted(profiling.load_history(log).collect(), key=lambda r: r.load_seq)
    assert [(r.run_id, r.load_seq, r.previous_run_id) for r in rows] == [(2, 1, 1), (1, 2, 3), (3, 3, None)]

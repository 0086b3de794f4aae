"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

import pytest

from forgepulse.plans import activity, intents, messages, questions, report, stored


def plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_single_answer_is_one_pruned_scan_and_a_top_k(spark, data_dir):
    p = plan(questions.user_most_repos(spark, f"{data_dir}/sf0.01"))
    assert "TakeOrderedAndProject" in p
    assert "Exchange hashpartitioning" not in p
    assert p.count("FileScan parquet") == 1
    assert "ReadSchema: struct<username:string,repositories:string>" in p


def test_filters_reach_the_scan(spark, data_dir):
    p = plan(stored.count_where(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,PushEvent)]" in p
    p = plan(questions.event_most_common(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(type)]" in p


def test_latest_events_limit_before_the_exchange(spark, data_dir):
    p = plan(questions.latest_event_types(spark, f"{data_dir}/sf0.01"))
    # Copies are dropped before the last step takes the top rows.
    assert p.index("TakeOrderedAndProject") < p.index("HashAggregate", p.index("TakeOrderedAndProject")) < p.index("MapInArrow")


def test_report_reads_each_table_a_bounded_number_of_times(spark, data_dir):
    p = plan(report.answer_report(spark, f"{data_dir}/sf0.01"))
    assert p.count("stored_users.parquet") == 1
    assert p.count("stored_repos.parquet") == 1
    assert p.count("stored_events.parquet") == 3


def test_one_json_parse_per_message(spark, data_dir):
    p = plan(messages.normalize_events(spark, f"{data_dir}/sf0.01"))
    physical = p.split("== Physical Plan ==")[-1]
    assert physical.count("from_json(") == 1


# Jobs that write tables round by round before they return.
RUNS_WHEN_CALLED = {"actor_repo_components", "influential_users", "search_repos"}

BATCH_JOBS = [
    (m, name)
    for m in (questions, stored, activity, messages, intents)
    for name in dir(m)
    if not name.startswith("_") and callable(getattr(m, name))
    and getattr(getattr(m, name), "__module__", "") == m.__name__
    and getattr(m, name).__code__.co_varnames[:2] == ("spark", "root")
    and name not in RUNS_WHEN_CALLED
]


# Jobs that take the latest events use one vectorised Arrow step per task.
LATEST_EVENT_JOBS = {"latest_event_types", "feed_latest_event_types", "render_histogram", "answer_chat_turns"}


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_udf_in_any_plan(spark, data_dir, module, name):
    p = plan(getattr(module, name)(spark, f"{data_dir}/sf0.001"), "extended")
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in p
    if name not in LATEST_EVENT_JOBS:
        assert "MapInArrow" not in p

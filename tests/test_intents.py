"""Intent detection on chat questions. The questions are made up for the test."""

from __future__ import annotations

from forgepulse.plans.intents import detect_intents, detect_intent

CASES = [
    ("Who has the most repositories?", "mostrepositories"),
    ("which user has the fewest repos", "leastrepositories"),
    ("Who has the most followers?", "mostfollowers"),
    ("Show me the user with the least followers", "leastfollowers"),
    ("Who is following the most people?", "mostfollowing"),
    ("who follows the fewest accounts", "leastfollowing"),
    ("Which repository has the most stars?", "moststars"),
    ("repo with the lowest number of stargazers", "leaststars"),
    ("What repo has the most watchers", "mostwatchers"),
    ("least watched repository", "leastwatchers"),
    ("Which repository was forked the most?", "mostforks"),
    ("repo with the fewest forks", "leastforks"),
    ("How many repositories have a wiki?", "repowithwiki"),
    ("What is the most common event?", "mostcommonevent"),
    ("Which event type is the rarest?", "leastcommonevent"),
    ("Show the latest events", "recentevents"),
    ("What's the weather like?", None),
    (None, None),
]


def test_detects_each_intent(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: r.intent for r in detect_intents(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [want for _, want in CASES]


def test_job_labels_every_user_turn(spark, data_dir):
    df = detect_intent(spark, f"{data_dir}/sf0.001")
    assert df.columns == ["conv_id", "turn", "text", "intent"]
    assert df.count() > 0


def test_turns_get_the_answers_of_their_intent(spark, data_dir):
    from forgepulse.plans import report
    from forgepulse.plans.intents import answer_turns

    root = f"{data_dir}/sf0.01"
    # Made-up chat turns.
    turns = spark.createDataFrame(
        [(1, 0, "Who has the most followers?"), (1, 1, "thanks!"), (2, 0, "show the latest events")],
        "conv_id int, turn int, text string")
    answers = report.answer_report(spark, root).unionByName(report.feed_answers(spark, root))
    got = answer_turns(turns, answers, report.INTENTS).collect()
    by_turn = {}
    for r in got:
        by_turn.setdefault((r.conv_id, r.turn), []).append(r)
    assert [r.question for r in by_turn[(1, 0)]] == ["user_most_followers"]
    assert by_turn[(1, 1)][0].intent is None and by_turn[(1, 1)][0].answer is None
    assert {r.question for r in by_turn[(2, 0)]} == {"feed_latest_event_types"}
    assert sum(r.value for r in by_turn[(2, 0)]) == 100

"""All chat answers in one table, and the chat client's intent dispatch.

Every answer row has ``question, subject, value, answer``: the question
name, the subject (a username, repository name or event type), a typed value
and an English sentence naming the metric.

``answer_report`` computes the twelve most/least answers with one scan per
table (``extremes_in_one_pass``) and shares the event-type counts between the
most- and least-common answers (Spark reuses the identical shuffle), so the
whole report reads each stored table a small, fixed number of times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.parsing import event_order, stored_counter
from forgepulse.functions.render import sentence
from forgepulse.operators import counting, events, extremes
from forgepulse.plans import questions as q
from forgepulse.sources import tables
from forgepulse.sources.feed import feed_events

ANSWER_COLUMNS = ("question", "subject", "value", "answer")
USER_METRICS = ("repositories", "followers", "following")
REPO_METRICS = ("stars", "watchers", "forks")


def _answers(df: DataFrame, question: str, subject: Column, value: Column, text: Column) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        subject.cast("string").alias("subject"),
        value.cast("bigint").alias("value"),
        text.alias("answer"),
    )


def _extreme_text(kind: str, direction: str, noun: str) -> Callable[[Column, Column], Column]:
    word = "most" if direction == "most" else "fewest"
    if noun == "following":
        return lambda s, v: sentence(s, f" is the {kind} following the {word} accounts: ", v, " following.")
    return lambda s, v: sentence(s, f" is the {kind} with the {word} {noun}: ", v, " ", noun, ".")


def _row(question: str, subject: Column, value: Column, text: Column) -> Column:
    return F.struct(
        F.lit(question).alias("question"),
        subject.cast("string").alias("subject"),
        value.cast("bigint").alias("value"),
        text.alias("answer"),
    )


def _table_answers(df: DataFrame, key: str, catalog: dict, kind: str, extra=()) -> DataFrame:
    """All most/least answers of one table (and ``extra`` one-row answers)
    from a single global aggregate, i.e. one scan of the table."""
    metrics = sorted({m for m, _, _ in catalog.values()})
    others = [c for c in df.columns if c != key and c not in metrics]
    typed = df.select(key, *[stored_counter(m).alias(m) for m in metrics], *others)
    one = typed.agg(*extremes.extreme_aggs(key, metrics), *[a for _, a, _ in extra])
    parts = []
    for question, (metric, direction, noun) in catalog.items():
        s = F.col(f"{direction}_{metric}")
        text = _extreme_text(kind, direction, noun)(s.getField("k"), s.getField("v"))
        parts.append(_row(question, s.getField("k"), s.getField("v"), text))
    for question, agg, text in extra:
        v = F.col(question)
        parts.append(_row(question, F.lit(None), v, text(v)))
    rows = one.select(F.inline(F.array(*parts)))
    return rows.where(F.col("subject").isNotNull() | F.col("value").isNotNull())


def _wiki_aggs() -> list:
    flag = F.col("has_wiki")
    return [
        ("repos_with_wiki", F.count(F.when(flag, F.lit(1))).alias("repos_with_wiki"),
         lambda v: sentence(v, " repositories have a wiki.")),
        ("repos_without_wiki", F.count(F.when(~flag, F.lit(1))).alias("repos_without_wiki"),
         lambda v: sentence(v, " repositories have no wiki.")),
    ]


def _common_answers(stored: DataFrame) -> DataFrame:
    """Most and least common type from one grouped count and one aggregate."""
    counts = counting.frequencies(stored, "type")
    n, t = F.col("n"), F.col("type")
    one = counts.agg(
        F.min(F.struct((-n).alias("o"), t.alias("type"), n.alias("n"))).alias("most"),
        F.min(F.struct(n.alias("o"), t.alias("type"), n.alias("n"))).alias("least"),
    )
    parts = []
    for question, col in (("event_most_common", "most"), ("event_least_common", "least")):
        s = F.col(col)
        text = sentence("The ", col, " common event type is ", s.getField("type"), ", with ", s.getField("n"), " events.")
        parts.append(_row(question, s.getField("type"), s.getField("n"), text))
    return one.select(F.inline(F.array(*parts))).where(F.col("subject").isNotNull())


def _first_last_answers(stored: DataFrame) -> DataFrame:
    """First and last event in one aggregate over the candidates."""
    c = events.timed_candidates(stored, need_type=True)
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(event_order("id", "created_at"))],
                   F.col("type").alias("type"), F.col("id").alias("id"))
    one = c.agg(F.min(key).alias("first"), F.max(key).alias("last"))
    parts = []
    for question, col in (("event_first", "first"), ("event_last", "last")):
        s = F.col(col)
        text = sentence(f"The {col} event is of type ", s.getField("type"), " (id ", s.getField("id"), ").")
        parts.append(_row(question, s.getField("type"), F.lit(None), text))
    return one.select(F.inline(F.array(*parts))).where(F.col("subject").isNotNull())


def common_rows(df: DataFrame, question: str) -> DataFrame:
    """Answer rows of a most/least common type result."""
    word = "most" if "most" in question else "least"
    text = sentence("The ", word, " common event type is ", F.col("type"), ", with ", F.col("n"), " events.")
    return _answers(df, question, F.col("type"), F.col("n"), text)


def first_last_rows(df: DataFrame, question: str) -> DataFrame:
    """Answer rows of a first/last event result (value NULL)."""
    word = "first" if question == "event_first" else "last"
    text = sentence(f"The {word} event is of type ", F.col("type"), " (id ", F.col("id"), ").")
    return _answers(df, question, F.col("type"), F.lit(None), text)


def histogram_rows(df: DataFrame, question: str) -> DataFrame:
    """Answer rows of a type histogram, one per type."""
    subject = F.coalesce(F.col("type"), F.lit("no type"))
    text = sentence(F.col("n"), " of the latest events are of type ", subject, ".")
    return _answers(df, question, F.col("type"), F.col("n"), text)


def answer_report(spark: SparkSession, root: str) -> DataFrame:
    """Answers to all nineteen chat questions, one row per answer."""
    users = tables.stored_users(spark, root)
    repos = tables.stored_repos(spark, root)
    stored = tables.stored_events(spark, root)
    typed = events.typed_events(stored)
    parts = [
        _table_answers(users.select("username", *USER_METRICS), "username", q.USER_QUESTIONS, "user"),
        _table_answers(repos.select("name", *REPO_METRICS, "has_wiki"), "name", q.REPO_QUESTIONS, "repository",
                       _wiki_aggs()),
        _common_answers(stored),
        _first_last_answers(stored),
        histogram_rows(events.latest_event_types(typed, 100), "latest_event_types"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answer rows of the latest-event histogram of the saved feed pages."""
    pages = tables.feed_pages(spark, root)
    return histogram_rows(events.latest_event_types(feed_events(pages), 100), "feed_latest_event_types")


def _single(question: str) -> Callable[[SparkSession, str], DataFrame]:
    """Answer rows of one question, computed on its own."""

    def run(spark: SparkSession, root: str) -> DataFrame:
        if question in q.USER_QUESTIONS or question in q.REPO_QUESTIONS:
            is_user = question in q.USER_QUESTIONS
            metric, direction, noun = (q.USER_QUESTIONS if is_user else q.REPO_QUESTIONS)[question]
            key = "username" if is_user else "name"
            df = getattr(q, question)(spark, root)
            text = _extreme_text("user" if is_user else "repository", direction, noun)(F.col(key), F.col(metric))
            return _answers(df, question, F.col(key), F.col(metric), text)
        if question in ("repos_with_wiki", "repos_without_wiki"):
            df = getattr(q, question)(spark, root)
            word = "have a wiki" if question == "repos_with_wiki" else "have no wiki"
            return _answers(df, question, F.lit(None), F.col("n"), sentence(F.col("n"), f" repositories {word}."))
        if question in ("event_most_common", "event_least_common"):
            return common_rows(getattr(q, question)(spark, root), question)
        if question in ("event_first", "event_last"):
            return first_last_rows(getattr(q, question)(spark, root), question)
        if question == "latest_event_types":
            return histogram_rows(q.latest_event_types(spark, root), question)
        if question == "feed_latest_event_types":
            return feed_answers(spark, root)
        raise KeyError(question)

    return run


# Intent token of the chat client -> question it maps to.
INTENTS = {
    "mostrepositories": "user_most_repos",
    "leastrepositories": "user_least_repos",
    "mostfollowers": "user_most_followers",
    "leastfollowers": "user_least_followers",
    "mostfollowing": "user_most_following",
    "leastfollowing": "user_least_following",
    "moststars": "repo_most_stars",
    "leaststars": "repo_least_stars",
    "mostwatchers": "repo_most_watchers",
    "leastwatchers": "repo_least_watchers",
    "mostforks": "repo_most_forks",
    "leastforks": "repo_least_forks",
    "repowithwiki": "repos_with_wiki",
    "mostcommonevent": "event_most_common",
    "leastcommonevent": "event_least_common",
    "recentevents": "feed_latest_event_types",
}


def answer_intent(spark: SparkSession, root: str, intent: str) -> DataFrame:
    """Rows answering one intent token, in the report's shape.

    An unknown token gives an empty result with the same columns.
    """
    question = INTENTS.get(intent)
    if question is None:
        return spark.createDataFrame([], "question string, subject string, value bigint, answer string")
    return _single(question)(spark, root)


def answer_most_followers_intent(spark: SparkSession, root: str) -> DataFrame:
    """The chat client's ``mostfollowers`` intent."""
    return answer_intent(spark, root, "mostfollowers")

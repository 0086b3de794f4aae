"""Map chat questions to the intent tokens the chat service answers.

A rule-based detector written as built-in column expressions (lower-casing
and regular expressions), so it runs inside whole-stage codegen over any
number of chat turns. A question names a subject (repositories, followers,
stars, an event type ...) and, for most/least questions, a direction; turns
that match no rule get a NULL intent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources import tables

# Words that mark a question as asking for the largest or the smallest value.
MOST_WORDS = r"\b(most|highest|largest|biggest|top|max(imum)?|greatest|popular)\b"
LEAST_WORDS = r"\b(least|fewest|lowest|smallest|min(imum)?|bottom)\b"

# Subject patterns, checked in this order; the first match decides.
SUBJECTS = [
    ("recentevents", r"\b(recent|latest|newest|last \d+) (public )?events?\b"),
    ("commonevent", r"\bevents?( types?)?\b.*\b(common|frequent|rare|rarest|often|popular)\b"
                    r"|\b(common|frequent|rare|rarest|popular)\b.*\bevents?\b"),
    ("repowithwiki", r"\bwikis?\b"),
    ("following", r"\b(following|follows|follow)\b"),
    ("followers", r"\bfollowers?\b"),
    ("stars", r"\b(stars?|starred|stargazers?)\b"),
    ("watchers", r"\b(watchers?|watched)\b"),
    ("forks", r"\b(forks?|forked)\b"),
    ("repositories", r"\b(repositories|repository|repos?)\b"),
]


def intent_of(text: Column) -> Column:
    """The intent token of one chat question, or NULL."""
    t = F.lower(text)
    most, least = t.rlike(MOST_WORDS), t.rlike(LEAST_WORDS)
    rare = t.rlike(r"\b(rare|rarest|uncommon|least)\b")
    out = None
    for subject, pattern in SUBJECTS:
        hit = t.rlike(pattern)
        if subject in ("recentevents", "repowithwiki"):
            value = F.lit(subject)
        elif subject == "commonevent":
            value = F.when(rare, F.lit("leastcommonevent")).otherwise(F.lit("mostcommonevent"))
        else:
            value = F.when(least, F.lit("least" + subject)).when(most, F.lit("most" + subject))
        out = F.when(hit, value) if out is None else out.when(hit, value)
    return out


def detect_intents(turns: DataFrame, text: str = "text") -> DataFrame:
    """Add ``intent`` to every chat turn."""
    return turns.withColumn("intent", intent_of(F.col(text)))


def detect_intent(spark: SparkSession, root: str) -> DataFrame:
    """Intent of every user turn of the stored chat conversations."""
    conv = tables.read_table(spark, root, "conversations").where(F.col("role") == "user")
    return detect_intents(conv.select("conv_id", "turn", "text"))


# At most this many answer rows exist: one per most/least, wiki, common and
# first/last question, and at most one per type among the latest 100 events
# (the stored table's and the feed's).
MAX_ANSWER_ROWS = 18 + 2 * 100


def answer_turns(turns: DataFrame, answers: DataFrame, intents: dict, text: str = "text") -> DataFrame:
    """Each chat turn with its intent and the answer rows of the question the
    intent maps to (none when no intent is detected or it has no answer).

    ``answers`` has ``question, subject, value, answer`` and is bounded by
    ``MAX_ANSWER_ROWS``, so it is broadcast to the tasks holding the turns,
    which are never shuffled.
    """
    spark = turns.sparkSession
    mapping = spark.createDataFrame(list(intents.items()), "intent string, question string")
    keyed = F.broadcast(answers.join(mapping, "question"))
    return detect_intents(turns, text).join(keyed, "intent", "left")


def answer_chat_turns(spark: SparkSession, root: str) -> DataFrame:
    """User turns of the stored conversations answered as the chat service
    would: intent, then the rows of the mapped question."""
    from forgepulse.plans.report import INTENTS, answer_report, feed_answers

    conv = tables.read_table(spark, root, "conversations").where(F.col("role") == "user")
    answers = answer_report(spark, root).unionByName(feed_answers(spark, root))
    return answer_turns(conv.select("conv_id", "turn", "text"), answers, INTENTS)

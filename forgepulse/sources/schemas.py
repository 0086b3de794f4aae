"""Schemas of the wire records, the stored tables and the topic messages.

Wire schemas are deliberately narrow: ``from_json`` then skips every field a
job does not read (URLs, nested owner structs, commit lists, long bios).
Counters are declared as variants, which keep their JSON type
(``{"$numberInt":"7"}``, ``7``, ``"7"``) for ``wire_counter``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
COUNTER = T.VariantType()

# Topic message as a broker hands it over.
MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Wire records: only the fields the ingest reads.
EVENT_WIRE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("type", S),
        T.StructField("actor", T.StructType([T.StructField("login", S)])),
        T.StructField("repo", T.StructType([T.StructField("name", S)])),
        T.StructField("payload", T.StructType([T.StructField("size", COUNTER)])),
        T.StructField("created_at", S),
    ]
)

REPO_WIRE = T.StructType(
    [
        T.StructField("full_name", S),
        T.StructField("size", COUNTER),
        T.StructField("stargazers_count", COUNTER),
        T.StructField("watchers_count", COUNTER),
        T.StructField("forks_count", COUNTER),
        T.StructField("has_wiki", T.BooleanType()),
    ]
)

USER_WIRE = T.StructType(
    [
        T.StructField("login", S),
        T.StructField("public_repos", COUNTER),
        T.StructField("followers", COUNTER),
        T.StructField("following", COUNTER),
        T.StructField("created_at", S),
    ]
)

# Stored tables: the ingest's flattened rows, every counter still text.
STORED_EVENTS = T.StructType(
    [T.StructField(n, S) for n in ("id", "type", "username", "repo", "size", "created_at")]
)
STORED_USERS = T.StructType(
    [T.StructField(n, S) for n in ("username", "repositories", "followers", "following", "created_at")]
)
STORED_REPOS = T.StructType(
    [T.StructField(n, S) for n in ("name", "size", "stars", "watchers", "forks")]
    + [T.StructField("has_wiki", T.BooleanType())]
)

# Typed tables, as the ingest writes them.
EVENTS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("type", S),
        T.StructField("username", S),
        T.StructField("repo", S),
        T.StructField("size", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
REPOS = T.StructType(
    [
        T.StructField("name", S),
        T.StructField("size", T.LongType()),
        T.StructField("stars", T.LongType()),
        T.StructField("watchers", T.LongType()),
        T.StructField("forks", T.LongType()),
        T.StructField("has_wiki", T.BooleanType()),
    ]
)
USERS = T.StructType(
    [
        T.StructField("username", S),
        T.StructField("repositories", T.LongType()),
        T.StructField("followers", T.LongType()),
        T.StructField("following", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STORED = {"events": STORED_EVENTS, "users": STORED_USERS, "repos": STORED_REPOS}

# The key field of each topic's records, used to decide whether a message is
# usable: users by login, events by id, repositories by full name.
TOPIC_KEYS = {"users": "login", "events": "id", "repos": "full_name"}

# Stored counters per entity.
USER_COUNTERS = ("repositories", "followers", "following")
REPO_COUNTERS = ("size", "stars", "watchers", "forks")

# The capitalised key layout of stored JSON-lines tables written by earlier
# ingest versions, per entity: stored key -> column. Counters are text there.
INGEST_LAYOUT = {
    "events": {"ID": "id", "Type": "type", "User": "username", "Repo": "repo", "Size": "size",
               "created_at": "created_at"},
    "users": {"Username": "username", "Repositories": "repositories", "Followers": "followers",
              "Following": "following", "created_at": "created_at"},
    "repos": {"Name": "name", "Size": "size", "Stars": "stars", "Watchers": "watchers", "Forks": "forks",
              "has_wiki": "has_wiki"},
}

"""Parse topic messages into typed rows, one row out per message in.

Each function works unchanged on a batch or a streaming DataFrame with a
``value`` column (binary payload or text). A value that is not one JSON object
(truncated, empty, ``null``, an array) yields a row of NULLs, so malformed
messages are kept, not dropped, and row counts match message counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forgepulse.functions.parsing import decode_payload, utc_time, wire_counter
from forgepulse.sources import schemas


MARK = "_end_of_record"


def payload_text(df: DataFrame, value: str = "value") -> Column:
    """The message payload as text, whatever its stored type."""
    if isinstance(df.schema[value].dataType, T.BinaryType):
        return decode_payload(value)
    return F.col(value)


def one_record(text: Column, schema: T.StructType) -> Column:
    """The record that ``text`` holds, or NULL if it is not exactly one valid JSON
    object.

    The JSON parser stops after the first value and does not see what follows it.
    So the text is parsed as the first element of an array with a mark as its
    second: anything but one value before the mark breaks the array or moves it.
    """
    marked = T.StructType([*schema.fields, T.StructField(MARK, T.BooleanType())])
    array = F.concat(F.lit("["), text, F.lit(f',{{"{MARK}":true}}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(array, T.ArrayType(marked), strict)
    return F.get(F.filter(F.array(parsed), lambda a: (F.size(a) == 2) & F.get(a, F.lit(1))[MARK]), F.lit(0))[0]


def _parsed(df: DataFrame, schema: T.StructType, keep: Sequence[str], value: str) -> DataFrame:
    # Parse once into a struct column; later projections read its fields, so
    # the JSON text is scanned a single time per message.
    return df.select(*keep, one_record(payload_text(df, value), schema).alias("_r"))


def normalize_events(df: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Event messages to ``id, type, username, repo, size, created_at``."""
    r = _parsed(df, schemas.EVENT_WIRE, keep, value)
    return r.select(
        *keep,
        F.col("_r.id").alias("id"),
        F.col("_r.type").alias("type"),
        F.col("_r.actor.login").alias("username"),
        F.col("_r.repo.name").alias("repo"),
        wire_counter(F.col("_r.payload.size")).alias("size"),
        utc_time(F.col("_r.created_at")).alias("created_at"),
    )


def normalize_repos(df: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Repository messages to ``name, size, stars, watchers, forks, has_wiki``.

    The look-alike fields ``name``, ``forks`` and ``watchers`` are not read.
    """
    r = _parsed(df, schemas.REPO_WIRE, keep, value)
    return r.select(
        *keep,
        F.col("_r.full_name").alias("name"),
        wire_counter(F.col("_r.size")).alias("size"),
        wire_counter(F.col("_r.stargazers_count")).alias("stars"),
        wire_counter(F.col("_r.watchers_count")).alias("watchers"),
        wire_counter(F.col("_r.forks_count")).alias("forks"),
        F.col("_r.has_wiki").alias("has_wiki"),
    )


def normalize_users(df: DataFrame, keep: Sequence[str] = (), value: str = "value") -> DataFrame:
    """User messages to ``username, repositories, followers, following, created_at``."""
    r = _parsed(df, schemas.USER_WIRE, keep, value)
    return r.select(
        *keep,
        F.col("_r.login").alias("username"),
        wire_counter(F.col("_r.public_repos")).alias("repositories"),
        wire_counter(F.col("_r.followers")).alias("followers"),
        wire_counter(F.col("_r.following")).alias("following"),
        utc_time(F.col("_r.created_at")).alias("created_at"),
    )


NORMALIZERS = {"events": normalize_events, "repos": normalize_repos, "users": normalize_users}


def _variant_text(v: Column, allow_scalars: bool) -> Column:
    """Text of a variant value.

    JSON strings give their content (escapes decoded). With ``allow_scalars``
    numbers and booleans give their literal; objects, arrays and null are
    always NULL.
    """
    kind = F.schema_of_variant(v)
    ok = (kind == "STRING") if not allow_scalars else ~(
        kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID")
    )
    return F.when(ok, F.variant_get(v, "$", "string"))


def parse_records(
    df: DataFrame, schema: T.StructType, keep: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Parse messages against a declared flat schema and expand into columns.

    Text fields take a JSON string's content, or a number's or boolean's
    literal; an object or array where text is declared is NULL. Other types
    follow the JSON parser: a boolean field accepts only ``true``/``false``.
    """
    wire = T.StructType(
        [
            T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
            for f in schema.fields
        ]
    )
    r = _parsed(df, wire, keep, value)
    cols = []
    for f in schema.fields:
        c = F.col("_r").getField(f.name)
        if isinstance(f.dataType, T.StringType):
            c = _variant_text(c, allow_scalars=True)
        cols.append(c.alias(f.name))
    return r.select(*keep, *cols)


def flatten_fields(
    df: DataFrame, fields: Mapping[str, str], keep: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Lift nested text fields to top-level columns with new names.

    ``fields`` maps each output name to a dotted path (``actor.login``). A
    missing path, a JSON null or a value that is not a JSON string gives NULL.
    The parents are not kept.
    """
    tree: dict = {}
    for path in fields.values():
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node.setdefault(parts[-1], None)

    def to_struct(node: dict) -> T.StructType:
        return T.StructType(
            [
                T.StructField(k, T.VariantType() if v is None else to_struct(v))
                for k, v in node.items()
            ]
        )

    r = _parsed(df, to_struct(tree), keep, value)
    cols = []
    for name, path in fields.items():
        leaf = F.col("_r")
        for p in path.split("."):
            leaf = leaf.getField(p)
        cols.append(_variant_text(leaf, allow_scalars=False).alias(name))
    return r.select(*keep, *cols)


# The user fields a profile parse declares.
USER_PROFILE = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("site_admin", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

# Nested event fields lifted by the event flattener.
EVENT_FIELDS = {
    "username": "actor.login",
    "display_login": "actor.display_login",
    "repo": "repo.name",
    "ref": "payload.ref",
    "action": "payload.action",
}

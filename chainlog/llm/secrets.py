"""Finding credentials in texts, weak ones only where their parts belong together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.texts import documents
from chainlog.sources.store import work_dir

#: Kinds reported wherever they stand: pattern, group that must be long enough, its least length.
#: Order is that of reports.
STRONG = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    # Shorter runs fail anyway; asking for the length here keeps prose from matching at every letter a to f.
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Parts that mean little alone: who signs in, with what, and where.
WEAK = {
    "identifier": r"""(?i)\b(?:user(?:name|_?id)?|login|account|client_?id|access_?(?:key_?)?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,}""",
    "key": r"[A-Za-z0-9+/_-]{20,}={0,2}",
    "endpoint": r"""(?i)\b(?:(?:https?|ftps?|sftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]{3,}|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._:-]{4,})""",
}
#: What a match must hold somewhere to count.
HOLDS = {"key": ("[0-9]", "[A-Z]", "[a-z]")}
#: The part each kind plays in signing in.
ROLES = {"assign": "key", "access": "identifier", "hex": "key", "identifier": "identifier", "key": "key", "endpoint": "endpoint"}
#: Characters between two parts that still belong together.
SCOPE = 300

SPANS = "array<struct<start:bigint,end:bigint,kind:string>>"


def spans_of(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All leftmost matches of a pattern as ``array<struct<start, end, kind>>`` in code points, end exclusive.

    The text between matches and the matches themselves give the positions;
    matches whose ``group`` is shorter than ``least``, or lacks what ``HOLDS``
    asks of the kind, are then dropped.
    """
    sizes = lambda parts: F.transform(parts, lambda p: F.length(p).cast("long"))
    held = lambda p: reduce(lambda a, b: a & b, [F.regexp(p, F.lit(x)) for x in HOLDS[kind]]) if kind in HOLDS else F.lit(True)
    kept = lambda parts: F.transform(parts, lambda p: F.when(held(p), F.length(p).cast("long")).otherwise(-1))
    found = F.arrays_zip(
        sizes(F.split(text, pattern, -1)).alias("gap"),
        sizes(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("size"),
        kept(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("kept"),
    )
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(acc, m):
        begin = acc["at"] + m["gap"]
        end = begin + F.coalesce(m["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["kept"] >= least, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    spans = F.aggregate(found, start, step)["spans"]
    named = F.transform(spans, lambda s: F.struct(s["start"], s["end"], F.lit(kind).alias("kind")))
    # Few texts match at all; the others cost one search.
    return F.when(F.regexp(text, F.lit(pattern)), named).otherwise(F.array().cast(SPANS))


def _ordered(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the order of their kinds, then by end."""
    place = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.element_at(place, s["kind"]).alias("place"), s["end"], s["kind"].alias("kind")))
    return F.array_sort(keyed)


def written(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``key``, ``base`` (strong spans) and ``spans`` (strong and linked weak ones) for every document.

    Strong kinds are reported wherever they stand.  Weak ones (a user name, a
    mixed string of 20 characters or more, an address) are reported only if a
    part of another role stands within ``scope`` characters, and at least one
    of the parts so linked is a secret key.  The link is an interval join on
    document and position: parts are dealt to strips as wide as the scope, each
    to all that it touches, and every strip meets itself and its neighbours, so
    a text full of addresses compares only what stands close.  Weak matches
    inside a strong one are the strong one's.  Only parts are shuffled, never
    texts.

    A NULL or empty text has no spans.  Rows that repeat an id are scanned each
    for itself.
    """
    work_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*[spans_of(body, kind, *rule) for kind, rule in STRONG.items()])
    weak = F.concat(*[spans_of(body, kind, pattern) for kind, pattern in WEAK.items()])
    found = docs.select(F.col(key).alias("_doc"), F.xxhash64(body).alias("_text"), base.alias("base"), weak.alias("weak")).checkpoint()
    inside = lambda w: F.exists("base", lambda b: (w["start"] < b["end"]) & (b["start"] < w["end"]))
    parts = (
        found.where(F.size("weak") > 0)
        .select("_doc", "_text", F.explode(F.concat("base", F.filter("weak", lambda w: ~inside(w)))).alias("part"))
        .distinct()
        .select("_doc", "_text", "part.*")
    )
    linked = _linked(parts, scope).groupBy(F.col("_doc").alias("d"), F.col("_text").alias("t"))
    linked = linked.agg(F.collect_set(F.struct("start", "end", "kind")).alias("linked"))
    both = found.join(linked, F.col("_doc").eqNullSafe(F.col("d")) & (F.col("_text") == F.col("t")), "left")
    both = both.select(F.col("_doc").alias(key), "base", F.coalesce("linked", F.array().cast(SPANS)).alias("linked"))
    kinds = [*STRONG, *WEAK]
    return both.select(key, _ordered(F.col("base"), kinds).alias("base"), _ordered(F.concat("base", "linked"), kinds).alias("spans"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that complete a credential with parts of other roles nearby."""
    roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    parts = parts.withColumn("role", F.element_at(roles, F.col("kind")))
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    near = parts.select(
        F.col("_doc").alias("d"), F.col("_text").alias("t"), F.col("start").alias("s"), F.col("end").alias("e"), F.col("role").alias("r"),
        F.explode(F.sequence(first - 1, last + 1)).alias("near"),
    )
    meets = [
        F.col("_doc").eqNullSafe(F.col("d")), F.col("_text") == F.col("t"), F.col("strip") == F.col("near"),
        F.col("role") != F.col("r"), (F.col("role") == "key") | (F.col("r") == "key"),
        F.col("start") - F.col("e") <= scope, F.col("s") - F.col("end") <= scope,
    ]
    weak = parts.where(F.col("kind").isin(*WEAK)).withColumn("strip", F.explode(F.sequence(first, last)))
    return weak.join(near, reduce(lambda a, b: a & b, meets), "left_semi")


def found_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Per document: strong matches by kind with a digest of their places, and all reported spans."""
    found = scan_secrets(documents(spark, base).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in STRONG], F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

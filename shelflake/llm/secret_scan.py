"""Find credentials in texts, linking weak parts that only mean something together.

Three kinds are reported wherever they stand: ``assign`` (a password, secret,
token or API key that is given a value), ``access`` (an access key id) and
``hex`` (a long hexadecimal string). Two weak kinds are reported only near their
counterparts: ``bare`` (a long mixed string without a name) with an identifier
in scope, and ``login`` (a named account) with both a secret and an endpoint in scope.

Everything runs as built-in column functions. The parts of all texts are rows of
one table; a range frame over their positions is the interval join that tells
which parts share a scope, in one sorted sweep and without listing pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.staging import spare_name

SCOPE = 400  # code points between parts that belong together
VALUE = r"[A-Za-z0-9+/_.=-]+"
GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
# Kind, pattern, the group that must have a least length, and that length; in order of report.
KINDS = (
    ("assign", rf"((?i:password|passwd|secret|token|api_?key)){GIVEN}({VALUE})", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("bare", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
             r"[A-Za-z0-9+/_-]{32,}+", 0, 32),
    ("login", rf"\b((?i:user(?:_?name)?|login|account|client_?id)){GIVEN}({VALUE})", 2, 3),
    ("endpoint", r"\b[a-z][a-z0-9+]{1,9}://[^\s\"'<>]+", 0, 8),
)
BASE = ("assign", "access", "hex")


def _parts(text: Column, order: int, pattern: str, group: int) -> Column:
    """One struct per match with the lengths of the text before it, of the match and of its value."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    lengths = F.transform(found, lambda part, i: F.struct(
        F.lit(order).alias("kind"), i.alias("nth"), F.length(part["gap"]).alias("gap"),
        F.length(part["match"]).alias("size"), F.length(part["value"]).alias("value")))
    return F.when(text.rlike(pattern), F.filter(lengths, lambda part: part["size"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,nth:int,gap:int,size:int,value:int>>"))


def credential_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, text_hash, copies, spans)``: one row per distinct id and text, with its credential spans.

    ``spans`` holds ``(start, kind, end)`` in code points, end exclusive, by start
    and then kind, where ``kind`` indexes ``KINDS``. A null text counts as empty
    and has none; rows equal in id and text are counted in ``copies``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    marker = F.array(F.struct(F.lit(-1).alias("kind"), *(F.lit(0).alias(c) for c in ("nth", "gap", "size", "value"))))
    parts = F.concat(marker, *(_parts(text, i, pattern, group) for i, (_, pattern, group, _) in enumerate(KINDS)))
    key = ["id", "text_hash"]
    rows = (docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.inline(parts))
            .groupBy(*key, "kind", "nth", "gap", "size", "value").agg(F.count("*").alias("copies"))
            .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(
                Window.partitionBy(*key, "kind").orderBy("nth")).cast("int"))
            .withColumn("start", F.col("end") - F.col("size")))
    least = F.element_at(F.lit([n for *_, n in KINDS]), F.greatest("kind", F.lit(0)) + 1)
    name = F.when(F.col("kind") >= 0, F.element_at(F.lit([k for k, *_ in KINDS]), F.greatest("kind", F.lit(0)) + 1))
    rows = rows.withColumn("name", name).where((F.col("kind") < 0) | (F.col("value") >= least))
    scope = Window.partitionBy(*key).orderBy("start").rangeBetween(-SCOPE, SCOPE)

    def near(*kinds: str) -> Column:
        return F.coalesce(F.max(F.col("name").isin(*kinds)).over(scope), F.lit(False))

    linked = rows.withColumn("reported", F.col("name").isin(*BASE)
                             | ((F.col("name") == "bare") & near("access", "login"))
                             | ((F.col("name") == "login") & near("bare", *BASE) & near("endpoint")))
    spans = F.collect_list(F.when(F.col("reported"), F.struct("start", "kind", "end")))
    return linked.groupBy(*key).agg(F.max("copies").alias("copies"), F.array_sort(spans).alias("spans"))


def spans_text(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    names = F.lit([k for k, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mark``, overlapping spans by one; other texts stay as they are."""
    key, hashed, spans = (spare_name(docs, c) for c in ("id", "hash", "spans"))
    found = (credential_spans(docs, id_column, text_column).where(F.size("spans") > 0)
             .select(F.col("id").alias(key), F.col("text_hash").alias(hashed), F.col("spans").alias(spans)))
    text = F.col(text_column)
    # Cut out what lies between the spans: each gap runs from the furthest end so far to the next start.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
    cut = F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done["at"], span["end"]).alias("at"),
        F.when((span["start"] > done["at"]) | (F.size(done["kept"]) == 0),
               F.concat(done["kept"], F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]))))
        .otherwise(done["kept"]).alias("kept")),
        lambda done: F.array_join(F.concat(done["kept"], F.array(
            F.substring(text, done["at"] + 1, F.length(text)))), mark))
    same = docs[id_column].eqNullSafe(F.col(key)) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(hashed))
    joined = docs.join(found, same, "left")
    return joined.withColumn(text_column, F.when(F.col(spans).isNull(), text).otherwise(cut)).select(*docs.columns)

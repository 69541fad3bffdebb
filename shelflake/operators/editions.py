"""Find one work under several ISBNs or spellings, without comparing every book with every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def plain_words(text: Column) -> Column:
    """Lower-case text with each run of anything but letters, marks and digits as one space, none at the edges."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{Nd}]+", " "))


def _cuts(size: Column, parts: int) -> list[Column]:
    """Where a text of ``size`` characters is cut into ``parts`` even pieces."""
    return [F.floor(size * i / parts).cast("int") for i in range(parts + 1)]


def _pieces(text: Column, parts: int) -> Column:
    """The pieces of a text, each with its number and the length of the text: what a similar text is looked up by."""
    cuts = _cuts(F.length(text), parts)
    return F.array(*(F.struct(F.lit(i).alias("piece"), F.length(text).alias("size"),
                              F.substring(text, a + 1, b - a).alias("part")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def _probes(text: Column, parts: int) -> Column:
    """The pieces that a text at most ``parts - 1`` edits away may share with this one.

    Of so many pieces one at least is free of edits. It begins where it would in the other
    text, moved by at most the number of edits.
    """
    edits, found = parts - 1, []
    for longer in range(-edits, edits + 1):
        size = F.length(text) + longer
        cuts = _cuts(size, parts)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for moved in range(-edits, edits + 1):
                # What lies before the piece moves it; what lies after makes up the rest of the difference.
                if abs(moved) + abs(longer + moved) <= edits:
                    found.append(F.when((size > 0) & (a + moved >= 0), F.struct(
                        F.lit(i).alias("piece"), size.alias("size"), F.substring(text, a + moved + 1, b - a).alias("part"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def similar_works(books: DataFrame) -> DataFrame:
    """Pairs of different ISBNs whose titles and authors together are at most ``MAX_EDITS`` edits apart.

    Titles must hold the same digits in the same order, so that volumes stay apart. Books without a title or author
    match none. Two edits leave the author equal, or the title equal, or one edit in
    each, and each case has its own lookup keys; only books that share a key are compared. Books that
    read alike are one work from the start, so editions are compared once, not each.
    """
    read = books.where(F.col("isbn").isNotNull()).select(
        "isbn", plain_words(F.col("title")).alias("title"), plain_words(F.col("author")).alias("author"))
    read = read.where("title <> '' AND author <> ''").distinct()
    works = read.select("title", "author").distinct().withColumns({
        "digits": F.regexp_replace("title", r"\P{Nd}+", ""), "work": F.xxhash64("title", "author")})
    title, author = F.col("title"), F.col("author")
    whole = F.lit(None).cast("struct<piece:int,size:int,part:string>")

    def keys(side) -> DataFrame:
        """Each work under all of its keys: the equal part, then a piece of what may differ."""
        def key(kind: int, same: Column, a: Column, b: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), same.alias("same"), a.alias("a"), b.alias("b"))
        both = F.flatten(F.transform(side(title, 2), lambda a: F.transform(side(author, 2), lambda b: key(2, F.lit(""), a, b))))
        found = F.concat(F.transform(side(title, 3), lambda a: key(0, author, a, whole)),
                         F.transform(side(author, 3), lambda b: key(1, title, whole, b)), both)
        return works.select("work", "digits", F.explode(found).alias("key"))

    # Keys outnumber the works by far, so each takes only its work's hash along. Spark's size estimates
    # leave out the rows that explode adds: without the hint it would broadcast them all.
    hashed = F.xxhash64("key", "digits").alias("key")
    left, right = keys(_pieces).select(hashed, F.col("work").alias("x")), keys(_probes).select(hashed, F.col("work").alias("y"))
    found = left.hint("merge").join(right, "key").where("x < y").select("x", "y").distinct()
    text = F.struct("title", "author", "digits")
    edits = F.levenshtein("x.title", "y.title") + F.levenshtein("x.author", "y.author")
    near = (found.withColumnsRenamed({"x": "one", "y": "other"})
            .join(works.select(F.col("work").alias("one"), text.alias("x")), "one")
            .join(works.select(F.col("work").alias("other"), text.alias("y")), "other")
            .where(F.col("x.digits") == F.col("y.digits"))
            .select("x", "y", edits.alias("edits")).where(F.col("edits") <= MAX_EDITS))
    near = near.unionByName(works.select(F.struct("title", "author", "digits").alias("x"),
                                         F.struct("title", "author", "digits").alias("y"), F.lit(0).alias("edits")))
    a = read.select(F.col("isbn").alias("one"), F.col("title").alias("t1"), F.col("author").alias("a1"))
    b = read.select(F.col("isbn").alias("other"), F.col("title").alias("t2"), F.col("author").alias("a2"))
    pairs = (near.join(a, (F.col("x.title") == a.t1) & (F.col("x.author") == a.a1))
             .join(b, (F.col("y.title") == b.t2) & (F.col("y.author") == b.a2)))
    return (pairs.where((F.col("one") < F.col("other")) | ((F.col("one") > F.col("other")) & (F.col("x") != F.col("y"))))
            .select(F.least("one", "other").alias("isbn_a"), F.greatest("one", "other").alias("isbn_b"), "edits"))

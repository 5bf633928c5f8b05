"""Removal of repeated passages, wherever in a line they begin and end.

A text is a sequence of word ids, and every word starts a suffix. Suffixes that
share their first ``least_words`` words form an interval of the suffix array. The
intervals are found by prefix doubling: suffixes get a name for the first half of
these words, those with a name of their own are discarded, and the others get a
name for all of them. Names are digests of the words, so equal ones mean a common
prefix without sorting all suffixes. A longer passage is a chain of such runs, each
starting a word after the one before, so it is found to its exact ends.

The first names are given to anchors only: in each window of words the one with
the smallest hash. Two copies of a passage have the same anchors, as each window
inside them picks the same word. The runs whose window picks one anchor are
compared together first. Inside a repeated passage they are all equal, so only
those around its ends are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import unused_name
from tessera.session import work_path

#: A repeated passage is removed from this many words on.
LEAST_WORDS = 50
_SPACES = " \t\n\x0b\f\r"
_SPACE = r"[\x20\x09-\x0D]"


def _word_ids(text: str) -> Column:
    return F.transform(F.split(F.btrim(text, F.lit(_SPACES)), _SPACE + "+"), lambda word: F.xxhash64(word))


def _window_minima(values: DataFrame, width: int) -> DataFrame:
    """``values`` with each element of ``least`` replaced by the smallest of the
    ``width`` elements from there on, as far as there are any."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = values.withColumn("least", F.transform("least", lambda x, i: F.least(x, F.get("least", i + step))))
        covered += step
    return values


def _short_runs(docs: DataFrame, size: int, least_words: int) -> DataFrame:
    """key and name of the runs of ``size`` words that start at anchors, with the
    first and last start of a longer run whose window has this anchor."""
    reach = least_words - size
    known = docs.select("key", _word_ids("text").alias("ids")).where(F.size("ids") >= least_words)
    # A hash above the word's place, so that the smallest value tells where it stands.
    ranked = F.transform("ids", lambda x, i: F.shiftleft(F.shiftrightunsigned(x, 33), 31) + i)
    known = _window_minima(known.withColumn("least", ranked), reach + 1)
    known = known.withColumn("anchors", F.array_distinct(F.slice("least", F.lit(1), F.size("ids") - least_words + 1)))
    place = lambda x: x.bitwiseAND((1 << 31) - 1).cast("int")

    def starts(x: Column, before: Column) -> Column:
        """The first run with anchor x: either x comes into reach or the smaller anchor before it is passed."""
        return F.when(before.isNull(), 0).when(x < before, place(x) - reach).otherwise(place(before) + 1)

    spans = F.transform(
        "anchors",
        lambda x, i: F.struct(
            place(x).alias("at"),
            starts(x, F.when(i > 0, F.get("anchors", i - 1))).alias("first"),
            F.coalesce(
                F.when(F.get("anchors", i + 1).isNotNull(), starts(F.get("anchors", i + 1), x) - 1),
                F.size("ids") - least_words,
            ).alias("last"),
        ),
    )
    found = known.select("key", "ids", F.inline(spans))
    return found.select("key", "first", "last", F.xxhash64(F.slice("ids", F.col("at") + 1, size)).alias("name"))


def _repeated(rows: DataFrame) -> DataFrame:
    """The rows whose name occurs again. The names are stored first, which lets
    Spark split the rows of a very common one in the join."""
    stored = work_path(rows.sparkSession, "names")
    rows.groupBy("name").count().where("count > 1").select("name").write.parquet(stored)
    return rows.join(rows.sparkSession.read.parquet(stored), "name", "left_semi")


def _compared(docs: DataFrame, spans: DataFrame, least_words: int) -> DataFrame:
    """``spans`` (key, name, and the first and last word that runs start at) with
    their place in all documents and the place where equal words come first."""
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("name", "first", "last")).alias("spans"))
    near = docs.join(spans, "key").select("key", "doc_id", "spans", _word_ids("text").alias("ids"))
    near = near.select("key", "doc_id", "ids", F.inline("spans"))
    words = F.slice("ids", F.col("first") + 1, F.col("last") - F.col("first") + least_words)
    whole = lambda column: column.cast("decimal(20,0)")
    document = whole(F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)))
    # Rows that share an id are told apart by a part of their key.
    inside = F.shiftleft(F.col("key").bitwiseAND((1 << 28) - 1), 31) + F.col("first")
    stored = work_path(docs.sparkSession, "runs")
    near.select(
        "key",
        "name",
        "first",
        "last",
        (document * F.lit(1 << 59).cast("decimal(18,0)") + whole(inside)).alias("place"),
        F.xxhash64(words).alias("a"),
        F.xxhash64(F.lit(1), words).alias("b"),
    ).write.parquet(stored)
    runs = docs.sparkSession.read.parquet(stored)
    firsts = runs.groupBy("a", "b").agg(F.min("place").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    kept = work_path(docs.sparkSession, "kept-runs")
    firsts.drop("copies").write.parquet(kept)
    return runs.join(docs.sparkSession.read.parquet(kept), ["a", "b"], "left")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """key, first and last word of runs of ``least_words`` words or more that
    occurred before. ``docs`` has doc_id, text and key."""
    stored = work_path(docs.sparkSession, "short-runs")
    _short_runs(docs, (least_words + 1) // 2, least_words).write.parquet(stored)
    together = _compared(docs, _repeated(docs.sparkSession.read.parquet(stored)), least_words)
    rest = _repeated(together.where("kept IS NULL OR place = kept").select("key", "name", "first", "last"))
    each = rest.select("key", "name", F.explode(F.sequence("first", "last")).alias("first"))
    single = _compared(docs, each.withColumn("last", F.col("first")), least_words)
    later = together.unionByName(single).where("place > kept")
    # A run that overlaps its own first copy leaves that copy whole.
    away = F.least(F.col("place") - F.col("kept"), F.lit(least_words)).cast("int")
    return later.select(
        "key", (F.col("first") + least_words - away).alias("first"), (F.col("last") + least_words - 1).alias("last")
    )


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``.

    A passage of ``least_words`` words or more that occurs again, in the same
    document or another, stays where it comes first by doc_id (an integer; nulls
    last) and word, and its later copies are removed. It may begin and end inside
    lines, and white space between words makes no difference. Shorter repeats
    stay. Lines that a removed passage stood between stay apart. The column
    ``removed_lines``, by how many lines a text got shorter, is added or
    replaced. Every row is kept, a text whose words are all removed becomes
    empty, null stays null, and repeated rows count as one document.
    """
    key = F.xxhash64("doc_id", "text")
    names = [name for name in docs.columns if name != "removed_lines"]
    own = {name: unused_name(docs, name) for name in ("key", "gaps", "rest", "words", "kept")}
    copies = repeated_passages(docs.select("doc_id", "text", key.alias("key")), least_words)
    # What stays lies in the gaps between removed runs and after the last one.
    before = Window.partitionBy("key").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    gaps = copies.withColumn("next", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
    gap = F.when(F.col("first") > F.col("next"), F.struct("next", F.col("first").alias("end")))
    cuts = gaps.groupBy(F.col("key").alias(own["key"])).agg(
        F.sort_array(F.collect_list(gap)).alias(own["gaps"]), (F.max("last") + 1).alias(own["rest"])
    )
    cut = F.col(own["rest"]).isNotNull()
    # Words with the space after them.
    words = F.when(cut, F.split(F.ltrim("text", F.lit(_SPACES)), f"(?<={_SPACE})(?!{_SPACE})"))
    joined = docs.withColumn(own["key"], key).join(cuts, own["key"], "left").withColumn(own["words"], words)
    rest = F.when(F.col(own["rest"]) < F.size(own["words"]), F.array(F.struct(F.col(own["rest"]).alias("next"), F.size(own["words"]).alias("end"))))
    joined = joined.withColumn(own["gaps"], F.when(rest.isNotNull(), F.concat(own["gaps"], rest)).otherwise(F.col(own["gaps"])))
    ends_line = lambda at: F.contains(F.get(own["words"], at), F.lit("\n"))
    part = lambda g, i: F.concat(
        F.when((i > 0) & ends_line(g["next"] - 1) & ~ends_line(F.get(own["gaps"], i - 1)["end"] - 1), "\n").otherwise(""),
        F.array_join(F.slice(own["words"], g["next"] + 1, g["end"] - g["next"]), ""),
    )
    indent = F.when(F.get(own["gaps"], F.lit(0))["next"] == 0, F.regexp_extract("text", f"^{_SPACE}*", 0)).otherwise("")
    joined = joined.withColumn(own["kept"], F.when(cut, F.concat(indent, F.array_join(F.transform(own["gaps"], part), ""))))
    lines = lambda text: F.when(F.col(text) == "", 0).otherwise(F.regexp_count(text, F.lit("\n")) + 1)
    return joined.select(
        *[F.coalesce(own["kept"], "text").alias("text") if n == "text" else n for n in names],
        F.when(cut, lines("text") - lines(own["kept"])).otherwise(0).alias("removed_lines"),
    )

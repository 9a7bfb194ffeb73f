"""Grouping spelling variants: words one letter apart, hung on the most frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.llm.texts import ascii_lower
from chainlog.sources.store import work_dir

#: A run of letters, Latin-1 ones included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters and occurrences that a word needs to take part.
MIN_CHARS = 6
MIN_COUNT = 5
#: How many times as often a word must occur as its variants do.
RATIO = 5
#: Letters in a gram, at least and at most, with one for either end of the word.
SHORTEST, LONGEST = 2, 8
#: A gram that occurs more often than this is made longer until it does not.
FREQUENT = 24


def count_words(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the runs of letters in all texts, A-Z lower-cased, that are long and frequent enough."""
    runs = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(LETTERS), F.lit(0))
    long = docs.select(F.explode(F.filter(runs, lambda w: F.length(w) >= min_chars)).alias("word"))
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def group_variants(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``min_chars`` letters that occurs ``min_count`` times.

    ``n_near`` counts the words that one inserted, deleted or replaced letter
    makes of it.  Its ``form`` is the most frequent of these, the first in
    code-point order on ties, if that occurs ``ratio`` times as often or more;
    NULL otherwise.  ``root`` is where following forms ends.  NULL and empty
    texts hold no words, and repeated rows count each time.
    """
    work_dir(docs.sparkSession)
    words = count_words(docs, text, min_chars, min_count).checkpoint()
    near = near_words(words).checkpoint()
    best = F.min_by(F.struct("other", "m"), F.struct(-F.col("m"), "other"))
    both = near.unionByName(near.select(F.col("other").alias("word"), F.col("m").alias("n"), F.col("word").alias("other"), F.col("n").alias("m")))
    formed = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.when(F.col("best.m") >= ratio * F.col("n"), F.col("best"))
    formed = formed.select("word", "n_near", usual["other"].alias("form"), usual["m"].alias("form_n")).checkpoint()
    roots = _ends(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return (
        words.join(formed, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, m``: all pairs of words one letter apart, each once, from ``word, n``.

    From every place of a word, a gram grows until few words hold it.  One
    changed letter affects only the grams that cover it, so if a word has more
    grams than can cover any one letter, it shares some with every near word:
    looking up one list more than that bound finds them all, and the lists are
    short.  The few words whose grams may all be affected meet each other
    on what is left of them without one letter instead.
    """
    padded = words.select("word", "n", F.concat(F.lit("^"), "word", F.lit("$")).alias("padded"))
    sizes = grown_sizes(padded)
    size = F.length("padded")

    def gram(at: Column) -> Column:
        # The map holds how many letters a frequent start at this place needs more.
        return F.struct(at.alias("at"), (SHORTEST + F.coalesce(F.try_element_at("more", at), F.lit(0))).alias("size"))

    fits = lambda g: (g["size"] <= LONGEST) & (g["at"] + g["size"] - 1 <= size)
    rows = padded.join(sizes, "word", "left").withColumn("grams", F.filter(F.transform(F.sequence(F.lit(1), size - SHORTEST + 1), gram), fits))
    covering = lambda at: F.size(F.filter("grams", lambda g: (g["at"] <= at) & (at < g["at"] + g["size"])))
    texts = F.array_distinct(F.transform("grams", lambda g: F.substring(F.col("padded"), g["at"], g["size"])))
    rows = rows.select("word", "n", F.array_max(F.transform(F.sequence(F.lit(2), size - 1), covering)).alias("bound"), texts.alias("grams"))

    # Any order serves that is the same for all words; hashes spread the lists evenly.
    ordered = F.transform(F.array_sort(F.transform("grams", lambda g: F.struct(F.xxhash64(g).alias("hash"), g.alias("gram")))), lambda g: g["gram"])
    without = F.transform(F.sequence(F.lit(1), F.length("word")), lambda at: F.concat(F.left("word", at - 1), F.substring(F.col("word"), at + 1, F.length("word"))))
    # No gram holds a blank.
    rest = F.transform(F.array_distinct(F.array_append(without, F.col("word"))), lambda w: F.concat(F.lit(" "), w))
    looked_up = F.slice(ordered, F.lit(1), F.col("bound") + 1)
    meeting = F.when(F.size("grams") > F.col("bound"), looked_up).otherwise(F.concat("grams", rest))
    lists = rows.select("word", "n", F.explode(meeting).alias("key"))
    others = lists.select("key", F.col("word").alias("other"), F.col("n").alias("m"))
    pairs = lists.join(others, "key").where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    return pairs.select("word", "n", "other", "m").distinct()


def grown_sizes(padded: DataFrame) -> DataFrame:
    """``word, more``: for each place of a word at which frequent grams start, how many do.

    If a gram is frequent, so are its own beginnings; a gram as much longer than the shortest is the first rare one.
    """
    starts = F.sequence(F.lit(1), F.length("padded") - SHORTEST + 1)
    lengths = lambda at: F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.length("padded") - at + 1))
    grams = lambda at: F.transform(lengths(at), lambda n: F.struct(at.alias("at"), F.substring(F.col("padded"), at, n).alias("gram")))
    rows = padded.select("word", F.inline(F.flatten(F.transform(starts, grams))))
    frequent = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > FREQUENT).select("gram")
    more = rows.join(frequent, "gram", "left_semi").groupBy("word", "at").agg(F.count(F.lit(1)).cast("int").alias("more"))
    return more.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("at", "more"))).alias("more"))


def _ends(steps: DataFrame) -> DataFrame:
    """``word, root`` after following ``root`` from word to word to the end; each round doubles the steps taken."""
    steps, moved = steps.checkpoint(), True
    while moved:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = not further.where("moved").isEmpty()
        steps = further.select("word", "root")
    return steps

"""Groups spelling variants of words with a permuterm index.

Every word, closed by a terminator, is rotated to start at each of its letters. Behind the
terminator stands the beginning of the word, so an edited letter can be moved to the end of a
rotation. Words that differ by one replaced letter then share all but the last letter of a
rotation, and a word with one letter less is that shared prefix itself.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantry.session import materialize, new_run_dir

LETTERS = "[A-Za-zÀ-ÿ]"
# Closes a word, and so may not stand inside one.
END = "\0"
# What a word is to a prefix range: the range itself, or that with one more letter. Where the same
# letter stands several times in a row, dropping any of them gives the same word; only the first counts.
WHOLE, EDITED, REPEATED = 0, 1, 2


def letter_runs(docs: DataFrame, least_letters: int) -> DataFrame:
    """Rows (doc_id, word): every unbroken run of at least ``least_letters`` Latin letters, with
    A to Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def count_words(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) for the words of at least so many letters that occur often enough."""
    counts = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """Rows (prefix, entry): each rotation of each word under the prefix ranges that it belongs to,
    its own and the one that leaves out its last letter."""
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("turn"))
    head = F.substring("word", F.lit(1), F.col("turn"))
    tail = F.substring("word", F.col("turn") + 1, F.length("word"))
    last, before = F.substring(head, -1, 1), F.substring("word", F.col("turn") - 1, F.lit(1))
    repeated = (F.col("turn") > 1) & (last == before)
    rotation = F.concat(tail, F.lit(END), head)

    def entry(prefix: Column, kind: Column) -> Column:
        return F.struct(prefix.alias("prefix"), F.struct((-F.col("n")).alias("rarity"), "word", kind.alias("kind")).alias("entry"))

    own = entry(rotation, F.lit(WHOLE))
    open_end = entry(F.substring(rotation, F.lit(1), F.length("word")), F.when(repeated, REPEATED).otherwise(EDITED))
    return turned.select(F.explode(F.when(F.col("turn") == 0, F.array(own)).otherwise(F.array(own, open_end))).alias("at")).select("at.*")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best) for every word with others around it that take one inserted, deleted or
    replaced letter: their number, and the most frequent one, ties to the smallest.

    The rotations are sorted, and each prefix range is scanned in one go. Words in a range differ in
    a single letter, so it has at most as many entries as the alphabet has letters, plus one,
    whatever the size of the table. Each pair of words counts in exactly one range."""

    def meets(one: Column, other: Column) -> Column:
        replaced = (one["kind"] != WHOLE) & (other["kind"] != WHOLE) & (one["word"] != other["word"])
        return replaced | (one["kind"] + other["kind"] == WHOLE + EDITED)

    ranges = rotations(words).withColumn("entries", F.collect_list("entry").over(Window.partitionBy("prefix"))).where(F.size("entries") > 1)
    near = ranges.select("entry.word", F.filter("entries", lambda other: meets(F.col("entry"), other)).alias("near")).where(F.size("near") > 0)
    return near.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))


def _roots(forms: DataFrame, ratio: int) -> DataFrame:
    """(word, root) by following forms to their end. Each pass doubles the steps made; a form is
    ``ratio`` times as frequent as its word, so few passes reach the end of any chain."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(63 / math.log2(ratio) + 1))):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(after, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        roots = materialize(moved.select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Leads rare spellings to the frequent ones that they vary.

    ``words`` has distinct words and their counts (word, n). A word's form is the most frequent
    word one edit away, if that is at least ``ratio`` times as frequent, else null; its root is the
    end of the chain of forms, or the word itself. Returns word, form, root, n, n_near (how many
    words are one edit away) and form_n. Null words are left out, and an empty table gives an empty
    result; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    spark = words.sparkSession
    path = new_run_dir(spark, "spellings")
    words.select("word", F.col("n").cast("long")).where("word is not null").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    near = words.join(near_words(words), "word", "left")
    frequent = -F.col("best.rarity") >= ratio * F.col("n")
    near.select(
        "word",
        F.when(frequent, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.rarity")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    rooted = forms.join(_roots(forms.where("form is not null"), ratio), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

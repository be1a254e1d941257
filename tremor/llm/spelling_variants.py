"""Spelling variants: which words differ by one letter, and which of them is the usual form.

All words form a trie that is a table: a row for each node (a beginning that words share) with
the letters that lead on from it, and the letters after those. The search is a frontier of
states (word, position, node, edits) that is joined to this table:

1. Every word stands on its own nodes, with no edit made. One join spends the edit: the letter at
   that position is replaced by another one that leads on, or left out. Only states whose next
   letter leads on as well are kept.
2. Each further join moves the states on by two, four, eight ... letters, which must be in the trie.
3. States at the end of a word are neighbours.

Near the root almost every letter leads on, so edits are only made in the second half of a word.
Those in the first half are found in a second trie, that of the words read backwards. A replacement
is looked for from the word with the smaller letter, a missing one from the longer word.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.sources.layers import work_folder

# Distinct words that a task counts before it hands them on.
HELD = 500_000

# A word's form must be this many times as frequent.
MORE = 10

_END = "$"


def count_words(documents: DataFrame, shortest: int = 7) -> DataFrame:
    """How often each word occurs in all texts: ``word``, ``n``.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF with at least ``shortest``
    of them; only A-Z are lower-cased. Null and empty texts have none."""
    # In Latin-1 every one of these letters is a byte; other characters become question marks.
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % shortest)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            found = pd.Series([w.decode("latin-1") for w in seen], dtype=object)
            return pd.DataFrame({"word": found, "n": list(seen.values())})

        for batch in batches:
            for text in batch["text"]:
                if text:
                    seen.update(run.findall(text.encode("latin-1", "replace").lower()))
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    found = documents.select("text").mapInPandas(counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _node(length: Column) -> Column:
    """The trie node of the first ``length`` letters of ``path``. Two beginnings that share a hash
    only let a state live on until words are compared in full."""
    return F.xxhash64("back", F.substring("path", F.lit(1), length))


def _letter(position: Column) -> Column:
    return F.substring("path", position, F.lit(1))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words (``word``, ``n``; no word twice) that one inserted, deleted or
    replaced letter turns into each other: ``word``, ``near``, ``near_n``, each pair both ways."""
    # Both readings of each word, with an end mark that is a letter of the trie like any other.
    size = F.length("word")
    forward, backward = F.concat("word", F.lit(_END)), F.concat(F.reverse("word"), F.lit(_END))
    readings = F.array(
        F.struct(F.lit(False).alias("back"), forward.alias("path"), F.floor(size / 2).alias("half")),
        F.struct(F.lit(True).alias("back"), backward.alias("path"), F.ceil(size / 2).alias("half")),
    )
    read = words.where(size > 0).select("word", "n", F.inline(readings))
    at = F.col("at")
    start = read.select("word", "n", "back", "path", F.explode(F.sequence(F.col("half").cast("int"), F.length("path") - 1)).alias("at"))
    start = start.withColumn("node", _node(at))

    edges = start.select("node", _letter(at + 1).alias("letter"), _letter(at + 2).alias("then")).distinct()
    edges = edges.groupBy("node", "letter").agg(F.array_join(F.collect_list("then"), "").alias("then"))
    table = edges.groupBy("node").agg(F.collect_list(F.struct("letter", "then")).alias("edges"))
    folder = work_folder(words.sparkSession)
    table.write.parquet(os.path.join(folder, "trie"))
    trie = words.sparkSession.read.parquet(os.path.join(folder, "trie"))

    here, following, second = _letter(at + 1), _letter(at + 2), _letter(at + 3)
    previous = F.when(at > 0, _letter(at)).otherwise("")
    # Of a run of equal letters only the last one, as the word is written, is left out.
    repeated = F.when(F.col("back"), here == previous).otherwise(here == following)
    replaced = F.filter("edges", lambda e: (e["letter"] > here) & (e["letter"] != _END) & e["then"].contains(following))
    leads_on = F.exists("edges", lambda e: (e["letter"] == following) & e["then"].contains(second))
    before, after = F.substring("path", F.lit(1), at), F.substring("path", at + 2, F.length("path"))
    edited = F.concat(
        F.transform(replaced, lambda e: F.concat(before, e["letter"], after)),
        F.when(leads_on & ~repeated, F.array(F.concat(before, after))).otherwise(F.array().cast("array<string>")),
    )
    edited = start.where(at < F.length("path") - 1).join(trie, "node").withColumn("edited", edited)
    states = edited.select("word", "n", "back", "at", F.explode("edited").alias("path")).withColumn("at", at + 2)

    longest = words.agg(F.max(size)).first()[0] or 0
    step = 2
    while step < longest:
        reached = F.least(at + step, F.length("path") - 1)
        states = states.withColumn("at", reached).withColumn("node", _node(at))
        states = states.join(trie.select("node"), "node", "left_semi")
        step *= 2
    whole = F.expr("substring(path, 1, length(path) - 1)")
    ends = states.select("word", "n", F.when(F.col("back"), F.reverse(whole)).otherwise(whole).alias("near"))
    pairs = ends.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(
        F.struct(F.col("word"), F.col("near"), F.col("near_n")),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame) -> DataFrame:
    """Each of ``words`` (``word``, ``n``; no word twice) with ``n_near``, the number of words one
    letter away; ``form``, the most frequent of them if it is at least ten times as frequent (the
    first in code-point order of several), with its ``form_n``; and ``root``, the last word that
    forms lead to. Null words are left out; an empty table gives no rows."""
    spark = words.sparkSession
    folder = work_folder(spark)
    words.where("word is not null").select("word", "n").write.parquet(os.path.join(folder, "words"))
    words = spark.read.parquet(os.path.join(folder, "words"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= MORE * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    ).write.parquet(os.path.join(folder, "forms"))
    known = spark.read.parquet(os.path.join(folder, "forms"))

    links = known.where("form is not null").select("word", "form")
    roots = links.withColumnRenamed("form", "root")
    # Each form is ten times as frequent as the one before, which bounds the steps to the last one.
    most = links.join(words.withColumnRenamed("word", "form"), "form").agg(F.max("n")).first()[0] or 1
    for _ in range(len(str(most)) - 1):
        onward = links.select(F.col("word").alias("root"), F.col("form").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

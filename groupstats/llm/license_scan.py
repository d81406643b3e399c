"""Finds license notices in texts, also those that were reworded here and there.

Every run of ``GRAM`` words of a text votes for the notices that hold the same run. A
vote's diagonal is the distance between its places in text and notice: a notice that stands
unchanged in a text puts all its votes on one diagonal, an inserted or missing word
moves the rest of them to a neighbouring one. So votes are counted by diagonal,
neighbouring diagonals are merged, and a span counts if it holds enough of the notice's
words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from groupstats.llm import tables

GRAM = 3
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"   # words are digits, lower-case letters and all beyond ASCII
KELVIN = "K"                            # the one sign whose lower-case form is an ASCII letter
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A wording that marks a license.

    An exact one has to stand in the text word for word; of the others a text
    must hold a ``share`` of the words in order.
    """
    label: str
    text: str
    exact: bool = False
    share: float = 0.8


# Names by which short notices refer to a license.
PHRASES = [
    Notice("mit", "under the mit license", exact=True),
    Notice("apache-2", "apache license version 2", exact=True),
    Notice("cc-by-nc", "cc by nc", exact=True),
]

# Sentences from the licenses' own texts, or that the licenses ask to be put into files.
NOTICES = [
    Notice("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                       "except in compliance with the License."),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                       "International License."),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                       "International License."),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files, to deal in the Software without restriction"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def words_of(text: Column) -> Column:
    """The words of a text, A to Z in lower case; of a null text none."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.contains(text, F.lit(KELVIN)), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(lower, BETWEEN), "")


def _grams(df: DataFrame, *keep: str) -> DataFrame:
    """Each run of ``GRAM`` words in the column ``words``: its place, words and hash."""
    at = df.select(*keep, "words", F.posexplode("words").alias("at", "w0"))
    run = [F.col("w0"), *(F.get("words", F.col("at") + i) for i in range(1, GRAM))]
    return at.select(*keep, "at", F.xxhash64(*run).alias("gram"), *(w.alias(f"w{i}") for i, w in enumerate(run)))


def _notices(spark: SparkSession, notices: list[Notice]) -> DataFrame:
    """One row per notice; those without a full run of words can't be found."""
    listed = F.array(*(F.struct(F.lit(i).alias("notice"), F.lit(x.label).alias("label"), F.lit(x.text).alias("text"),
                                F.lit(x.exact).alias("exact"), F.lit(float(x.share)).alias("share"))
                       for i, x in enumerate(notices)))
    table = spark.range(1).select(F.inline(listed)).withColumn("words", words_of(F.col("text")))
    return table.withColumn("size", F.size("words")).where(F.col("size") >= GRAM).drop("text")


def find_notices(texts: DataFrame, notices: list[Notice]) -> DataFrame:
    """The places of notices in keyed texts (``key_id``, ``key_text``, ``text``).

    Returns the key, ``label``, ``exact``, ``start`` (in words, from 0), ``length``
    and ``share``, the part of the notice's words found there.
    """
    # A few dozen notices of a sentence or two each: some thousand runs of words at most.
    known = _notices(texts.sparkSession, notices)
    runs = F.broadcast(_grams(known, "notice", "label", "exact", "share", "size")
                       .where(F.col(f"w{GRAM - 1}").isNotNull()).withColumnRenamed("at", "own_at"))
    key = ["key_id", "key_text"]
    placed = _grams(texts.select(*key, words_of(F.col("text")).alias("words")), *key)
    votes = placed.join(runs, ["gram", *(f"w{i}" for i in range(GRAM))])
    notice = [*key, "notice", "label", "exact", "share", "size"]
    # The set keeps repeated rows of the table from voting twice; a notice bounds its size.
    diagonals = (votes.groupBy(*notice, (F.col("at") - F.col("own_at")).alias("diagonal"))
                 .agg(F.collect_set("own_at").alias("held")))
    along = Window.partitionBy(*key, "notice").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(along)
    apart = F.coalesce(F.col("exact") | (step > F.greatest(F.lit(1), F.col("size") / 8)), F.lit(False))
    covered = F.array_distinct(F.flatten(F.collect_list(F.flatten(F.transform(
        "held", lambda at: F.sequence(at, at + GRAM - 1))))))
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(along)).groupBy(*notice, "span")
             .agg(covered.alias("covered"), F.min(F.col("diagonal") + F.array_min("held")).alias("start"),
                  F.max(F.col("diagonal") + F.array_max("held") + GRAM).alias("end")))
    found = F.size("covered") / F.col("size")
    return spans.where(found >= F.when(F.col("exact"), 1.0).otherwise(F.col("share"))).select(
        *key, "label", "exact", "start", (F.col("end") - F.col("start")).alias("length"), found.alias("share"))


def scan_licenses(docs: DataFrame, notices: list[Notice] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """License labels of each document.

    Returns one row for each input row: the id; ``n_words``; ``n_base``, the number
    of places where an exact notice stands, with the first word of the earliest
    and the latest of them (null without one); their ``base_labels``; the ``labels``
    of all notices; and as ``score`` the largest part of a notice found. Labels are
    distinct, sorted and joined by commas. A null or empty text has no words and no
    labels. Repeated rows and missing ids are judged one by one, an empty table
    gives an empty result, and other columns are ignored.
    """
    key = tables.row_key(F.col(id_col), F.col(text_col))
    texts = docs.select(F.col(id_col).alias("own_id"), *key, F.col(text_col).alias("text"))
    base = lambda value: F.when(F.col("exact"), value)
    names = lambda value: F.array_join(F.array_sort(F.collect_set(value)), ",")
    found = (find_notices(texts, PHRASES + NOTICES if notices is None else notices).groupBy("key_id", "key_text")
             .agg(F.count(base(F.col("start"))).alias("n_base"), F.min(base(F.col("start"))).alias("first_word"),
                  F.max(base(F.col("start"))).alias("last_word"), names(base(F.col("label"))).alias("base_labels"),
                  names("label").alias("labels"), F.max("share").alias("score")))
    counted = texts.select("own_id", "key_id", "key_text", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, ["key_id", "key_text"], "left").select(
        F.col("own_id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))

"""License notices in texts, also reworded ones, by votes of word sequences for a place.

All sequences of a few words of a text are joined with those of known notices.
A match says where in the text the notice would begin: its diagonal.  Matches on
one diagonal are summed, neighbouring diagonals merged (a word added or left out
moves the rest of a notice by one), and a place counts if it holds enough
different parts of the notice.  Short phrases must match whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further phrases and passages of usual notices.
NOTICES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
}

#: Words in a joined sequence: of short phrases, and of notices with ``LONG`` words or more.
SHORT_GRAM, LONG_GRAM, LONG = 2, 4, 8


def _words(text: Column) -> Column:
    """Runs of letters and digits, A-Z in lower case; characters beyond ASCII count as letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _gram(words: Column, size: int) -> Callable[[Column], Column]:
    """The hash of the ``size`` words from a place on."""
    return lambda at: F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def _places(words: Column, size: int) -> Column:
    """Where sequences of ``size`` words start."""
    count = F.size(words) - size
    return F.when(count >= 0, F.sequence(F.lit(0), count)).otherwise(F.array().cast("array<int>"))


def _notice_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each word sequence of a notice: gram, at, notice, label, stated, grams, size."""
    known = [F.struct(F.lit(i).alias("notice"), F.lit(text).alias("text"), F.lit(label).alias("label"),
                      F.lit(i < len(phrases)).alias("stated"))
             for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    rows = spark.range(1).select(F.inline(F.array(*known))).withColumn("words", _words(F.col("text")))
    rows = rows.withColumn("size", F.when(~F.col("stated") & (F.size("words") >= LONG), LONG_GRAM).otherwise(SHORT_GRAM))
    grams = F.lit(None)
    for size in (SHORT_GRAM, LONG_GRAM):
        grams = F.when(F.col("size") == size, F.transform(
            _places(F.col("words"), size), _gram(F.col("words"), size))).otherwise(grams)
    return (rows.withColumn("all", grams)
                .select("notice", "label", "stated", "size", F.size("all").alias("grams"),
                        F.posexplode("all").alias("at", "gram")))


def license_notices(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                    least_percent: int = 60, slack: int = 3, keep: list[str] | None = None,
                    text_column: str = "text") -> DataFrame:
    """Add to each row the licenses that its text names or quotes.

    ``phrases`` and ``notices`` map texts of two words or more to labels.  Phrases, and notices of
    fewer than ``LONG`` words, must occur whole, word by word; of a longer notice at
    least ``least_percent`` of its word sequences must lie together, with up to
    ``slack`` words added or left out between two of them.

    New columns: ``n_words``; ``n_phrases``, the places of phrases, with ``first_word`` and
    ``last_word``, where the first and the last of them begin (words from 0; else
    NULL); ``phrase_labels``; ``labels``, of phrases and notices, both sorted and
    distinct; ``spans`` (label, start, words) of all finds by place; and ``score``, the share
    of the best notice that was found (1 for a whole phrase, 0 for none).

    NULL and empty texts have no words and labels.  Repeated rows stay, as do rows
    without an id; of columns with clashing names the new ones remain.
    """
    spark = docs.sparkSession
    known = _notice_grams(spark, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    # a few hundred hashes: notices are short and given by the caller
    wanted = {size: [] for size in (SHORT_GRAM, LONG_GRAM)}
    for row in known.select("size", "gram").distinct().collect():
        wanted[row["size"]].append(row["gram"])

    new = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "spans", "score"]
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    words = F.col("words")

    def matches(size: int) -> Column:
        gram = _gram(words, size)
        return F.transform(F.filter(_places(words, size), lambda i: gram(i).isin(wanted[size])),
                           lambda i: F.struct(i.alias("place"), gram(i).alias("gram")))

    hits = F.concat(*[matches(size) for size, grams in wanted.items() if grams])
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), _words(F.col(f"`{text_column}`")).alias("words"))
    # stored, so that a row's number stays its own
    rows = stored(rows.select("row", F.size(words).cast("long").alias("n_words"), hits.alias("hits"),
                              F.monotonically_increasing_id().alias("id")), "license-hits")

    votes = (rows.select("id", F.inline("hits")).join(F.broadcast(known), "gram")
                 .groupBy("id", "notice", "label", "stated", "size", "grams",
                          (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("found"), F.min("place").alias("start"), F.max("place").alias("end")))
    by_diagonal = Window.partitionBy("id", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("size") == LONG_GRAM, slack).otherwise(0)
    finds = (votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
                  .withColumn("place", F.sum("apart").over(by_diagonal))
                  .groupBy("id", "notice", "label", "stated", "size", "grams", "place")
                  .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
                       F.min("start").alias("start"), (F.max("end") + F.col("size")).alias("end")))
    least = F.when(F.col("size") == LONG_GRAM, F.lit(least_percent)).otherwise(100)
    finds = finds.where(100 * F.col("found") >= least * F.col("grams"))
    stated = F.when(F.col("stated"), F.col("start").cast("long"))
    found = finds.groupBy("id").agg(
        F.count(stated).alias("n_phrases"), F.min(stated).alias("first_word"), F.max(stated).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("stated"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.array_sort(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("words"), "label"))).alias("spans"),
        F.max(F.col("found") / F.col("grams")).alias("score"))
    none = {"n_phrases": F.lit(0).cast("long"), "phrase_labels": F.array().cast("array<string>"),
            "labels": F.array().cast("array<string>"), "score": F.lit(0.0),
            "spans": F.array().cast("array<struct<start: int, words: int, label: string>>")}
    return (rows.drop("hits").join(found, "id", "left")
                .select("row.*", *[F.coalesce(F.col(c), none[c]).alias(c) if c in none else F.col(c) for c in new]))

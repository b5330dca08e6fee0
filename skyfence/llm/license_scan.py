"""Find licence notices in documents with MinHash bands over overlapping text windows.

Windows of up to ``WINDOW`` five-word shingles are cut from every template, one
from each shingle on. A text gets windows of the same lengths, one from each of
its shingles that any template holds; its other shingles cannot match and are left
out. Windows that share one of ``BANDS`` bands of ``ROWS`` hashes retrieve a
template, which happens with a probability above 0.9998 at a similarity of 0.6 or
more. As a text's window starts with the notice and is no longer than it, other
licence text beside the notice does not lower that similarity. Templates found
that way are verified by the exact share of their shingles that the text holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.staging import staged

SHINGLE_WORDS = 5
WINDOW = 16
BANDS = 20
ROWS = 2
LEAST_CONTAINMENT = 0.8

# Notices as their licences give them, or as authors usually write them.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT notice": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 statement": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 statement": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}


def _shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: a hash of every five words in a row, in order; null if there are fewer."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashed = df.withColumn("words", F.transform(words, lambda w: F.xxhash64(w))).drop("text")
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE_WORDS))),
    )
    return hashed.withColumn("shingles", F.when(F.size("words") >= SHINGLE_WORDS, runs)).drop("words")


def _bands(window: Column) -> Column:
    """One key for each band of the window's MinHash signature."""

    def smallest(seed: int) -> Column:
        return F.array_min(F.transform(window, lambda x: F.xxhash64(x, F.lit(seed))))

    return F.array(*(F.xxhash64(F.lit(b), *(smallest(b * ROWS + r) for r in range(ROWS))) for b in range(BANDS)))


def scan_licenses(documents: DataFrame, templates: dict[str, str] = TEMPLATES, least_containment: float = LEAST_CONTAINMENT) -> DataFrame:
    """Rows of ``doc_id``, ``license``, ``containment`` and ``first_word`` for each template found in each text.

    ``containment`` is the share of the template's distinct shingles in the
    text, ``first_word`` the place of the first of them. Words are letters and
    digits in any case. Templates under five words are refused, as their
    shingles would not be comparable; texts under five words, empty and null
    ones match nothing.
    """
    spark = documents.sparkSession
    notices = _shingles(spark.createDataFrame(list(templates.items()), "license string, text string"))
    known = {r["license"]: r["shingles"] for r in notices.collect()}
    if short := [name for name, shingles in known.items() if not shingles]:
        raise ValueError(f"templates under {SHINGLE_WORDS} words: {short}")
    starts = F.sequence(F.lit(0), F.greatest(F.size("shingles") - WINDOW, F.lit(0)))
    pieces = notices.select("license", "shingles", F.explode(starts).alias("at"))
    pieces = pieces.select("license", F.explode(_bands(F.slice("shingles", F.col("at") + 1, F.lit(WINDOW)))).alias("band")).distinct()

    every = sorted({x for shingles in known.values() for x in shingles})
    places = F.transform("shingles", lambda x, i: F.struct(i.alias("at"), x.alias("shingle")))
    hits = _shingles(documents.select("doc_id", "text")).select("doc_id", F.filter(places, lambda p: p["shingle"].isin(every)).alias("hits"))
    # Filtered only once written: pushed below the expressions above, the filter would repeat them for every word.
    hits = staged(hits, "license-hits").where(F.size("hits") > 0)

    def windows_of(length: int) -> Column:
        """From each hit on, the shingles that lie less than ``length`` behind it."""

        def window(first: Column, i: Column) -> Column:
            near = F.filter(F.slice("hits", i + 1, F.lit(length)), lambda p: p["at"] < first["at"] + length)
            return F.transform(near, lambda p: p["shingle"])

        return F.transform("hits", window)

    windows = F.concat(*(windows_of(n) for n in sorted({min(len(shingles), WINDOW) for shingles in known.values()})))
    bands = F.array_distinct(F.flatten(F.transform(windows, _bands)))
    # The templates are a fixed list, so they and their bands are small enough to send everywhere.
    found = hits.select("doc_id", F.explode(bands).alias("band")).join(F.broadcast(pieces), "band").select("doc_id", "license").distinct()

    own = notices.select("license", F.array_distinct("shingles").alias("template"))
    held = F.filter("hits", lambda p: F.array_contains("template", p["shingle"]))
    shared = F.size(F.array_distinct(F.transform("held", lambda p: p["shingle"])))
    return (
        found.join(hits, "doc_id")
        .join(F.broadcast(own), "license")
        .withColumn("held", held)
        .select("doc_id", "license", (shared / F.size("template")).alias("containment"), F.array_min("held")["at"].alias("first_word"))
        .where(F.col("containment") >= least_containment)
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))

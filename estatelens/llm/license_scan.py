"""The licence of each file: its own notice, or that of the nearest directory above.

An SPDX tag names its licence outright.  Files named like licence files are
compared whole with the full texts of licences, all others sentence by sentence
with the notices that files usually carry, both by TF-IDF cosine.  A file named
like a licence file licenses its directory; files without a notice of their own
inherit from the nearest directory above them that has a licence.  Equal
sentences are compared once, however many files carry them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import stored

_FULL_TEXTS = Path(__file__).parent / "licenses"


def _gnu(kind: str, version: str) -> str:
    name = f"GNU {kind}General Public License"
    return (
        f"This work is licensed under the {name}, version {version}. This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


def _creative_commons(short: str, long: str) -> str:
    return f"Licensed under CC {short} 4.0. This work is licensed under a Creative Commons {long} 4.0 International License."


#: Notices by which files declare a licence; each sentence that speaks of rights counts alone.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software "
    "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
    "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "BSD-3-Clause": "Released under the BSD License. Use of this source code is governed by a BSD-style license that can be found in the LICENSE file. "
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. Released under the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "Proprietary": "All rights reserved. All rights reserved, no part may be reproduced without written permission.",
}
#: Words without which a text is not under a licence of the family, however close the rest is.
MARKS = {
    "AGPL": r"affero|\bAGPL",
    "Apache": r"apache",
    "Artistic": r"artistic",
    "BSD": r"\bBSD|redistribution and use",
    "CC": r"\bCC|creative commons",
    "CC0": r"\bCC0|creative commons",
    "GFDL": r"free documentation",
    "GPL": r"general\s+public|\bGPL",
    "ISC": r"\bISC\b|permission to use, copy",
    "LGPL": r"(lesser|library)\s+general|\bLGPL",
    "MIT": r"\bMIT\b|permission is hereby granted",
    "MPL": r"mozilla|\bMPL",
    "Proprietary": r"rights reserved",
}
#: The first licence of the GNU family that a text names; others are named in its terms.
FIRST_GNU = r"(?i)(?:(affero|lesser|library)\s+)?general\s+public"
NOTICE = r"(?i)\blicen[sc]|copyright|rights reserved|permission is hereby granted|redistribution and use|spdx-"
FILE_NAMES = r"(?i)(^|/)(licen[sc]e|copying|notice)([-.][^/]*)?$"
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]*[A-Za-z0-9+](?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]*[A-Za-z0-9+])*)"
#: Full texts share most of their common words, so only near equality tells them apart.
LEAST_WHOLE = 0.9

_WRAP = r"\r?\n[ \t]*(?:(?:[#*;%]+|//+|--+)[ \t]*)?(?=[^\s#*;%/-])"
_OPENINGS = r"Licensed|Released|Distributed|Copyright|This (?:work|program|library|software|file) is|Permission is hereby|Redistribution and use|All rights reserved"
_BREAK = rf"\r?\n|(?<=[.!?])\s+(?=\p{{Lu}})|\s+(?=(?:{_OPENINGS})\b)"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda t: t != "")


def _notices(text: Column) -> Column:
    """The sentences that speak of rights, with lines taken one by one and joined to paragraphs."""
    sentences = F.concat(F.split(text, _BREAK), F.split(F.regexp_replace(text, _WRAP, " "), _BREAK))
    return F.array_distinct(F.transform(F.filter(sentences, lambda s: s.rlike(NOTICE)), F.trim))


def _matched(texts: DataFrame, templates: DataFrame, least: float) -> DataFrame:
    """The closest template (license, text) of each text (key, n, text), if its cosine is at least ``least``.

    Of a licence and reserved rights, as many headers have both, the licence counts.
    """
    family = F.regexp_extract("license", r"^[A-Za-z]+0?", 0)
    marks = F.create_map(*[F.lit(x) for name, mark in MARKS.items() for x in (name, f"(?i){mark}")])
    templates = templates.select(F.xxhash64("license", "text").alias("template"), "license", "text")
    term_counts = lambda frame, key: frame.select(*key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("tf"))
    own = term_counts(texts, ["key", "n"])
    asked = term_counts(templates, ["template", "license"])
    total = texts.agg(F.sum("n")).first()[0] or 0
    # Rare terms weigh more; how rare is counted over all files' texts.
    weights = own.groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.log((1 + F.lit(total)) / (1 + F.coalesce("df", F.lit(0)))) + 1
    weigh = lambda frame: frame.join(weights, "term", "left").withColumn("w", F.col("tf") * weight).drop("tf", "df")
    own, asked = stored(weigh(own)), stored(weigh(asked))
    product = own.select("key", "term", "w").join(asked.select("term", "template", "license", F.col("w").alias("v")), "term")
    product = product.groupBy("key", "template", "license").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    own = own.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("own_norm"))
    asked = asked.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    scored = product.join(own, "key").join(F.broadcast(asked), "template").withColumn("cosine", F.col("dot") / F.col("own_norm") / F.col("norm"))
    close = scored.where(F.col("cosine") >= least).join(texts.select("key", "text"), "key")
    plain = (family != "GPL") | (F.regexp_extract("text", FIRST_GNU, 1) == "")
    close = close.where(F.regexp_like("text", marks[family]) & plain)
    return close.groupBy("key").agg(F.max(_rank()).alias("best"))


def _rank() -> Column:
    return F.struct((F.col("license") != "Proprietary").alias("open"), "cosine", "license")


def file_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """The licence of every file (``path``, slash-separated and unique, and ``text``).

    Returns path, license (null if unknown), found_in and cosine.  ``found_in`` is
    the file's own path for a notice in it, else the directory it inherits from.
    ``license`` is an SPDX identifier without "-only" or "-or-later", or
    "Proprietary".  A null text has no notice; a null path has no directory.  If a
    directory has several licence files, the closest match counts, then the greater name.
    """
    spark = files.sparkSession
    text = F.col("text")
    own = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    own = own.withColumn("whole", F.coalesce(F.col("path").rlike(FILE_NAMES), F.lit(False)))
    speaks = text.rlike(NOTICE)
    own = stored(
        own.select(
            F.monotonically_increasing_id().alias("file"),
            "path",
            "whole",
            F.when(speaks, F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"-(only|or-later)\b|\+", "")).alias("tag"),
            F.when(speaks, _notices(text)).alias("notices"),
            F.when(F.col("whole"), text).alias("text"),
        )
    )
    notices = own.select("file", F.explode("notices").alias("key"))
    short = spark.createDataFrame(list(TEMPLATES.items()), "license string, text string").select("license", F.explode(_notices(text)).alias("text"))
    counted = stored(notices.groupBy("key").agg(F.count("*").alias("n")).withColumn("text", F.col("key")))
    by_notice = notices.join(stored(_matched(counted, short, least)), "key").groupBy("file").agg(F.max("best").alias("by_notice"))

    full = spark.createDataFrame([(p.stem, p.read_text()) for p in sorted(_FULL_TEXTS.glob("*.txt"))], "license string, text string")
    whole = own.where("text is not null").select("file", F.sha2("text", 256).alias("key"), "text")
    counted = stored(whole.groupBy("key").agg(F.count("*").alias("n"), F.first("text").alias("text")))
    by_text = whole.select("file", "key").join(_matched(counted, full, LEAST_WHOLE), "key").select("file", F.col("best").alias("by_text"))

    tagged = F.when(F.col("tag") != "", F.struct(F.lit(True).alias("open"), F.lit(1.0).alias("cosine"), F.col("tag").alias("license")))
    own = own.select("file", "path", "whole", "tag").join(by_notice, "file", "left").join(by_text, "file", "left")
    own = stored(own.withColumn("best", F.coalesce(tagged, "by_text", "by_notice")).select("path", "best.license", "best.cosine", "whole"))

    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    parent = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    licensed = own.where("whole and license is not null and path is not null").groupBy(parent.alias("directory"))
    licensed = licensed.agg(F.max(F.struct("cosine", "license")).alias("given"))
    open_ = own.where("license is null")
    steps = open_.where("path is not null").select("path", F.posexplode(above).alias("depth", "directory"))
    nearest = steps.join(licensed, "directory").groupBy("path").agg(F.max(F.struct("depth", "directory", "given")).alias("best"))
    inherited = open_.select("path").join(nearest, "path", "left")
    return own.where("license is not null").select("path", "license", F.col("path").alias("found_in"), "cosine").union(
        inherited.select("path", "best.given.license", "best.directory", "best.given.cosine")
    )

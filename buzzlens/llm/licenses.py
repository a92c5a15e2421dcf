"""Licences of files, from their notices and from the licence files of the folders above.

Every line and paragraph of a file is held against short notices and standard headers by TF-IDF
cosine; whole licence files, and the comments that open other files, against whole licence texts.
Document frequencies count the lines of all files, for every word.
A file without a notice of its own takes the licence of the nearest folder above it
whose licence file has one.

Only DataFrame expressions are used.  Null and empty texts have no notice.  Files with a null path
keep their own notice and inherit nothing.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzlens.session import materialize, run_dir

# SPDX identifiers and the notices by which files commonly refer to them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((name.removesuffix("-only").removesuffix("-or-later"), f"SPDX-License-Identifier: {name}")
      for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "MIT", "MPL-2.0", *(
          f"{name}{end}" for name in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")
          for end in ("", "-only", "-or-later")))),
]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
# Lines without words part paragraphs, also inside a comment.
_GAP = r"\n(?:[^a-zA-Z0-9\n]*+\n)++"
_OPENING_COMMENT = (r"^\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->"
                    r"|(?:(?:#|//|--|;|%)[^\n]*+\s*+)++)")
_BETWEEN_WORDS = r"[^a-z0-9.-]+|\.(?![0-9])|(?<![a-z0-9])-"


def license_texts() -> list[tuple[str, str]]:
    """SPDX identifiers and texts of whole licences."""
    folder = Path(__file__).parent / "license_texts"
    return [(x.stem, x.read_text("utf-8")) for x in sorted(folder.glob("*.txt"))]


def standard_headers() -> list[tuple[str, str]]:
    """The headers that licences ask for in source files, whole and by the paragraph that names them."""
    folder = Path(__file__).parent / "license_texts" / "headers"
    found = [(x.stem, x.read_text("utf-8")) for x in sorted(folder.glob("*.txt"))]
    permission = dict(license_texts())["MIT"].split("\n\n")[1]
    return [*found, *((name, text.split("\n\n")[0]) for name, text in found), ("MIT", permission)]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BETWEEN_WORDS), "")


def _once(value: Column) -> Column:
    """``value``, computed once a row however many later expressions and filters use it."""
    return F.explode(F.array(value))


def _key(path: str, text: str) -> Column:
    """The same for files that have the same notices: those with equal texts, if both or neither
    are licence files by name."""
    named = F.coalesce(F.col(path).rlike(LICENSE_FILE), F.lit(False)).cast("string")
    return F.unhex(F.md5(F.concat(named, F.col(text))))


def notices(files: DataFrame, path: str, text: str, known: list[tuple[str, str]],
            texts: list[tuple[str, str]], least_cosine: float) -> DataFrame:
    """``key`` (of ``_key``), ``license`` and ``cosine`` of the best notice in each file that has one."""
    key = _key(path, text)
    n_short, known = len(known), [*known, *texts]
    spark, folder = files.sparkSession, run_dir(files.sparkSession, "licenses")
    listed = spark.range(1).select(F.posexplode(F.array(*(F.lit(n) for _, n in known)))
                                   .alias("notice", "text"))
    terms = {r.notice: Counter(r.words)
             for r in listed.select("notice", _words(F.col("text")).alias("words")).collect()}
    vocabulary = sorted(set().union(*terms.values()))
    lines = files.select(key.alias("key"),
                         F.posexplode(F.split(text, "\n")).alias("line", "text")).select(
        "key", "line", _once(_words(F.col("text"))).alias("words"))

    named = F.coalesce(F.col(path).rlike(LICENSE_FILE), F.lit(False))
    whole = F.when(named, F.col(text)).otherwise(F.regexp_extract(text, _OPENING_COMMENT, 0))
    # each line's words, and those of each paragraph of several lines
    paragraphs = files.select(key.alias("key"), F.posexplode(F.split(text, _GAP))
                              .alias("paragraph", "text")).select(
        "key", "paragraph", _once(F.transform(F.split("text", "\n"), _words)).alias("words"))
    units = paragraphs.select("key", "paragraph", F.posexplode(F.when(
        F.size("words") > 1, F.array_append("words", F.flatten("words"))).otherwise(F.col("words")))
        .alias("line", "words")).select(
        "key", (F.shiftleft(F.col("paragraph").cast("long"), 32) + F.col("line")).alias("line"), "words")
    wholes = (files.select(key.alias("key"), whole.alias("text")).where("text != ''")
              .select("key", F.lit(0).cast("long").alias("line"), _words(F.col("text")).alias("words")))

    # the null beside each line's words counts the lines
    counts = materialize(
        lines.select(F.explode(F.array_append(F.array_distinct("words"), F.lit(None))).alias("term"))
        .groupBy("term").agg(F.count("*").alias("n")), f"{folder}/terms")
    listed = _table(spark, [(t,) for t in [*vocabulary, None]], "term string")
    df = {r.term: r.n for r in counts.join(F.broadcast(listed), counts.term.eqNullSafe(listed.term))
          .select(counts.term, "n").collect()}
    rare = math.log(1 + df.get(None, 0)) + 1
    idf = {t: rare - math.log(1 + df.get(t, 0)) for t in vocabulary}

    shares = {}
    for notice, words in terms.items():
        length = math.hypot(*(n * idf[t] for t, n in words.items()))
        shares[notice] = {t: n * idf[t] / length for t, n in words.items()}
    short = [shares[i] for i in range(n_short)]
    needed = _needed(short, least_cosine)
    near = (_possible(units.where(F.exists("words", lambda w: w.isin(needed))), short, least_cosine)
            .withColumn("whole", F.lit(False))
            .unionAll(_possible(wholes, [shares[i] for i in range(n_short, len(known))], least_cosine)
                      .withColumn("whole", F.lit(True))))
    shares = materialize(_table(
        spark, [(t, i, known[i][0], i >= n_short, x) for i, ts in shares.items()
                for t, x in ts.items()],
        "term string, notice int, license string, whole boolean, share double"), f"{folder}/shares")
    weighed = materialize(
        near.select("key", "whole", "line", F.explode("words").alias("term"))
        .groupBy("key", "whole", "line", "term").agg(F.count("*").alias("tf"))
        .join(counts, "term").select(
            "key", "whole", "line", "term", (F.col("tf") * (rare - F.log1p("n"))).alias("weight")),
        f"{folder}/lines")
    lengths = weighed.groupBy("key", "whole", "line").agg(F.sqrt(F.sum(F.col("weight") ** 2))
                                                  .alias("length"))
    best = (weighed.join(F.broadcast(shares), ["term", "whole"]).groupBy("key", "whole", "line", "notice", "license")
            .agg(F.sum(F.col("weight") * F.col("share")).alias("dot"),
                 F.count("*").alias("shared")).where("shared > 1")
            .join(lengths, ["key", "whole", "line"])
            .select("key", "license", F.round(F.col("dot") / F.col("length"), 9).alias("cosine"))
            .where(F.col("cosine") >= least_cosine)
            .groupBy("key").agg(_best("cosine", "license")))
    return materialize(best.select("key", "best.license", (-F.col("best.far")).alias("cosine")),
                       f"{folder}/notices")


def _needed(shares: Iterable[dict[str, float]], least_cosine: float) -> list[str]:
    """Words of which a line must hold one to come that near to any notice.

    Without its heaviest words a notice's vector is too short for the cosine.
    """
    needed = set()
    for words in shares:
        left = 1.0
        for term, share in sorted(words.items(), key=lambda x: (-x[1], x[0])):
            if left < least_cosine ** 2 - 1e-9:
                break
            needed.add(term)
            left -= share ** 2
    return sorted(needed)


def _possible(units: DataFrame, shares: list[dict[str, float]], least_cosine: float) -> DataFrame:
    """The rows of ``units`` whose ``words`` leave that cosine to one of the notices possible.

    However long a unit is, its cosine is at most the length of the part of the notice's vector
    that lies on words they share.
    """
    notices = F.from_json(F.lit(json.dumps([
        [{"term": t, "square": x * x} for t, x in words.items()] for words in shares])),
        "array<array<struct<term: string, square: double>>>")
    terms = F.from_json(F.lit(json.dumps(sorted(set().union(*shares)))), "array<string>")
    # so many of its heaviest words a notice needs, at least two
    heaviest = [accumulate(sorted((x * x for x in words.values()), reverse=True)) for words in shares]
    fewest = max(2, min((1 + sum(x < least_cosine ** 2 - 1e-9 for x in sums) for sums in heaviest), default=2))
    return (units.withColumn("held", _once(F.array_intersect("words", terms)))
            .where(F.size("held") >= fewest)
            .where(F.exists(notices, lambda notice: F.aggregate(
                notice, F.lit(0.0), lambda total, x: total + F.when(
                    F.array_contains("held", x["term"]), x["square"]).otherwise(0.0))
                >= least_cosine ** 2 - 1e-9))
            .drop("held"))


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table from values, without Python on the executors."""
    names = [x.split()[0] for x in schema.split(", ")]
    values = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(values), f"array<struct<{schema}>>")))


def _best(cosine: str, name: str) -> Column:
    """The highest cosine, negated, and its licence; ties to the first name."""
    return F.min(F.struct((-F.col(cosine)).alias("far"), F.col(name).alias("license"))).alias("best")


def file_licenses(files: DataFrame, path: str = "path", text: str = "text", *,
                  known: list[tuple[str, str]] | None = None,
                  texts: list[tuple[str, str]] | None = None, least_cosine: float = 0.8) -> DataFrame:
    """``files`` without the text, with ``license``, ``cosine`` and ``license_from``.

    ``license_from`` is the file's own path or that of the folder it inherits from; all
    three are null where no licence is found.  ``known`` holds short notices and headers, ``texts``
    whole licences; by default those of this module.
    """
    known = [*NOTICES, *standard_headers()] if known is None else known
    texts = license_texts() if texts is None else texts
    own = notices(files, path, text, known, texts, least_cosine)
    folder = F.regexp_replace(path, "/?[^/]*$", "")
    rows = files.withColumn("notice_key", _key(path, text)).drop(text)
    given = (rows.where(F.col(path).rlike(LICENSE_FILE)).join(own, F.col("notice_key") == own.key)
             .groupBy(folder.alias("above"))
             .agg(_best("cosine", "license"))
             .select("above", F.col("best.license").alias("given"),
                     (-F.col("best.far")).alias("given_cosine")))
    parts = F.split("folder", "/")
    folders = files.select(F.regexp_replace(path, "/?[^/]*$", "").alias("folder")).distinct()
    above = folders.where("folder is not null").select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(
            k.alias("depth"), F.array_join(F.slice(parts, 1, k), "/").alias("above")))).alias("up")) \
        .select("folder", "up.*").distinct()
    nearest = (above.join(given, "above").groupBy("folder")
               .agg(F.max(F.struct("depth", "above", "given", "given_cosine")).alias("up"))
               .select(F.col("folder").alias("in_folder"), "up.above", "up.given", "up.given_cosine"))
    return (rows.join(own, F.col("notice_key") == own.key, "left")
            .join(nearest, F.regexp_replace(path, "/?[^/]*$", "") == F.col("in_folder"), "left")
            .select(*files.drop(text).columns, F.coalesce("license", "given").alias("license"),
                    F.coalesce("cosine", "given_cosine").alias("cosine"),
                    F.coalesce(F.when(own.license.isNotNull(), F.col(path)), "above").alias("license_from")))

"""Finding the licence of each file from its notices and from the directories above it.

Whole texts, comments and single sentences are compared with the texts, standard
headers and short notices of well-known licences by the cosine of their TF-IDF
vectors; the longest part that is close to one decides. SPDX identifiers and the
title lines of some licences count as they stand; several identifiers in one file
all apply. A file without a notice of its own inherits that of the nearest
directory above it that has a licence file (``LICENSE``, ``COPYING`` and the like) or,
in its place, a ``README``, ``NOTICE`` or index page that names a licence. Notices in other
files hold for these files only.

All of it is column expressions and joins on paths. Each distinct part is
compared once, however many files hold it. Terms are weighted by their rate in the
known texts, so a file's licence doesn't depend on the other files.

Defined cases: null texts hold no notice; files without a path have no
directories; notices that match two licences equally well take the first by
name; a directory whose licence files disagree, or aren't recognised, passes on
nothing, neither its own licences nor those of the directories above it.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import materialize
from shoplens.sources.tables import table_path

LEAST_COSINE = 0.6

#: Short notices by licence, as they stand in headers and footers.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms are permitted under the BSD 3-Clause License",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "Released into the public domain under CC0 1.0 Universal",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: The folder of licence texts (``<licence>.txt``) and standard headers (``<licence>.header.txt``).
TEXTS = "licence_texts"
#: Title lines of licences that differ from a sister licence in a few passages only.
TITLES = {
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE",
    "CC-BY-4.0": "Attribution 4.0 International",
    "CC-BY-NC-4.0": "Attribution-NonCommercial 4.0 International",
    "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives 4.0 International",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike 4.0 International",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives 4.0 International",
}
_MENTION = r"(?i)licen[cs]e|public domain|SPDX-"
#: Every licence text and standard header holds one of these.
_LEGAL = _MENTION + "|warrant|redistribut|permission"
_BODY = "(?i)warrant|redistribut|permission"
_COMMENT = (r'(?sm)/[*].*?[*]/|<!--.*?-->|""".*?"""|' r"(?:^[ \t]*+(?://|#|--|;|%|[.][.] |dnl |rem )[^\n]*+\n?)++")
#: What stands in a comment before its licence.
_BEFORE = r"(?is)^.*?(?=copyright|licen[cs]e|permission|redistribut|this (?:program|file|library|software|source|work))"
_LINES = r"[<>\n]+|(?<=[.!?;])[ \t]+"
#: Sentences that go on over line ends.
_SENTENCES = r"[<>]+|\n[^A-Za-z0-9\n]*\n|(?<=[.!?;])\s+"
_NAME = r"[(]*[A-Za-z0-9.+-]*[A-Za-z0-9+][)]*"
_SPDX = rf"SPDX-License-Identifier:[ \t]*({_NAME}(?: +(?:AND|OR|WITH) +{_NAME})*)"
_TERMS = ("regexp_extract_all(regexp_replace(lower(sentence), '([0-9])[.]0(?![0-9.]*[0-9])', '$1'), "
          "'[a-z]+|[0-9]+(?:[.][0-9]+)*', 0)")
_LICENCE_FILE = r"^(un)?(licen[cs]es?|copying)([._-].*)?$"
_ABOUT_FILE = r"^(notice|readme|index)([._-].*)?$"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def known_texts() -> list[tuple[str, str]]:
    """Licences with their texts, standard headers, short notices and names."""
    texts = [(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8"))
             for f in resources(__package__).joinpath(TEXTS).iterdir() if f.name.endswith(".txt")]
    return sorted({*texts, *NOTICES.items(),
                   *((licence, before + licence) for licence in {*dict(texts), *TITLES} for before in ("", "Licensed under "))})


def _vectors(sentences: DataFrame, frequency: DataFrame, total: int) -> DataFrame:
    """``part, term, weight`` with weights of length one a part."""
    terms = sentences.selectExpr("part", f"explode({_TERMS}) AS term").groupBy("part", "term").count()
    weighted = terms.join(F.broadcast(frequency), "term", "left").selectExpr(
        "part", "term", f"(1 + ln(count)) * (ln((1 + {total}D) / (1 + coalesce(df, 0))) + 1) AS weight")
    length = weighted.groupBy("part").agg(F.expr("sqrt(sum(weight * weight))").alias("length"))
    return weighted.join(length, "part").selectExpr("part", "term", "weight / length AS weight")


def notice_licences(sentences: DataFrame) -> DataFrame:
    """``part, licence, cosine`` for those distinct texts (``part``, ``sentence``) that are close to a known one."""
    texts = known_texts()
    known = ", ".join(f"named_struct('part', {n}, 'licence', {_quoted(k)}, 'sentence', {_quoted(v)})"
                      for n, (k, v) in enumerate(texts))
    known = materialize(sentences.sparkSession.range(1).selectExpr(f"inline(array({known}))"), "licences")
    frequency = known.selectExpr(f"explode(array_distinct({_TERMS})) AS term").groupBy("term").agg(
        F.count("*").alias("df"))
    found = _vectors(sentences, frequency, len(texts))
    notice = materialize(_vectors(known, frequency, len(texts)).join(known, "part").selectExpr(
        "part AS text", "licence", "term", "weight AS other"), "licences")
    return (found.join(F.broadcast(notice), "term").groupBy("part", "text", "licence")
            .agg(F.expr("sum(weight * other)").alias("cosine")).where(f"cosine >= {LEAST_COSINE}").groupBy("part")
            .agg(F.expr("min_by(struct(licence, cosine), struct(-round(cosine, 9), licence))").alias("best"))
            .select("part", "best.*"))


def _parts() -> str:
    """The parts of ``text`` that can name a licence, longest first by ``size``."""
    def each(size: int, parts: str) -> str:
        return f"transform({parts}, s -> named_struct('size', {size}, 'sentence', trim(s)))"

    def mentions(pattern: str) -> str:
        return f"filter(split(text, {_quoted(pattern)}, -1), s -> s RLIKE {_quoted(_MENTION)})"

    whole = f"if(text RLIKE {_quoted(_BODY)}, array(regexp_replace(text, '<[^>]*>', ' ')), array())"
    comments = f"filter(regexp_extract_all(text, {_quoted(_COMMENT)}, 0), s -> s RLIKE {_quoted(_LEGAL)})"
    comments = f"transform({comments}, s -> regexp_replace(s, {_quoted(_BEFORE)}, ''))"
    several = "concat_ws(' AND ', transform(s, x -> if(x LIKE '% OR %' AND x NOT LIKE '(%', concat('(', x, ')'), x)))"
    named = (f"flatten(transform(array(array_distinct(regexp_extract_all(text, {_quoted(_SPDX)}, 1))), "
             f"s -> if(size(s) > 1, array({several}), s)))")
    titled = ", ".join(f"if(text RLIKE {_quoted(f'(?m)^[ *#/]*+(?:Creative Commons )?{title}[ ]*$')}, {_quoted(licence)}, NULL)"
                       for licence, title in TITLES.items())
    return (f"array_distinct(concat({each(0, named)}, {each(0, f'array_compact(array({titled}))')}, "
            f"{each(1, whole)}, {each(2, comments)}, {each(3, mentions(_LINES))}, {each(3, mentions(_SENTENCES))}))")


def file_licences(files: DataFrame) -> DataFrame:
    """``id, path, licence, cosine, inherited_from`` for every row of ``files`` (``id``, ``path``, ``text``)."""
    parts = materialize(files.where(f"text RLIKE {_quoted(_LEGAL)}").selectExpr("id", "path", f"inline({_parts()})")
                        .selectExpr("id", "path", "size", "sentence", "md5(sentence) AS part"), "notices")
    known = notice_licences(parts.where("size > 0").select("part", "sentence").distinct())
    named = parts.where("size = 0").selectExpr(
        "id", "path", "size",
        "regexp_replace(regexp_replace(sentence, '-only|-or-later|[+]', ''), '^[(]([^()]*)[)]$', '$1') AS licence", "1D AS cosine")
    close = parts.where("size > 0").join(known, "part").select("id", "path", "size", "licence", "cosine")
    own = materialize(named.union(close).groupBy("id", "path").agg(
        F.expr("min_by(struct(licence, cosine), struct(size, -round(cosine, 9), licence))").alias("best")).select(
        "id", "path", "best.*"), "notices")
    folder = r"regexp_replace(path, '/+[^/]*/*$', '')"
    name = "lower(regexp_extract(path, '([^/]*)/*$', 1))"
    speak = (files.where(f"path LIKE '%/%' AND {name} RLIKE '{_LICENCE_FILE}'").select("id", "path").join(
        own.selectExpr("id AS i", "path AS p", "licence"), F.expr("id <=> i AND path = p"), "left")
        .selectExpr("path", "coalesce(licence, '') AS licence", "true AS own_file").union(
            own.where(f"path LIKE '%/%' AND {name} RLIKE '{_ABOUT_FILE}'").selectExpr("path", "licence", "false")))
    agreed = speak.groupBy(F.expr(folder).alias("folder")).agg(
        F.expr("max(licence) FILTER (WHERE own_file)").alias("a"), F.expr("min(licence) FILTER (WHERE own_file)").alias("b"),
        F.max("licence").alias("c"), F.min("licence").alias("d")).selectExpr(
        "folder", "nullif(CASE WHEN a = b OR a IS NULL AND c = d THEN coalesce(a, c) END, '') AS passed")
    paths = files.select("path").where("path LIKE '%/%'").selectExpr(f"{folder} AS below").distinct()
    above = paths.selectExpr("below", "split(below, '/') AS parts").selectExpr(
        "below", "explode(transform(sequence(1, size(parts)), n -> array_join(slice(parts, 1, n), '/'))) AS folder")
    nearest = above.join(agreed, "folder").groupBy("below").agg(
        F.expr("max_by(struct(folder, passed), length(folder))").alias("near"))
    return (files.select("id", "path").join(own.selectExpr("id AS i", "path AS p", "licence", "cosine"),
                                            F.expr("id <=> i AND path <=> p"), "left")
            .join(nearest, F.expr(f"{folder} = below AND path LIKE '%/%'"), "left")
            .selectExpr("id", "path", "coalesce(licence, near.passed) AS licence", "cosine",
                        "if(licence IS NULL AND near.passed IS NOT NULL, near.folder, NULL) AS inherited_from"))


def page_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page with its licence; the directories are those of its address."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return file_licences(pages.selectExpr(
        "page_id AS id", r"regexp_replace(regexp_replace(url, '^[a-z]+://', ''), '[?#].*$', '') AS path",
        "html AS text")).withColumnsRenamed({"id": "page_id"})

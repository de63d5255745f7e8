"""Finding licence notices by the sentences they are made of.

A text's sentences are normalised and mapped to the licence sentences known
here. The order in which those occur is then read by the licence rules, the
most demanding first: each rule takes the sentences it explains away, so the
clauses of one licence are not reported again as a shorter one. Spark
expressions do all of the work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import prepare
from candlewick.sources.tables import read_table

#: Known licence sentences by identifier, in lower case, with single blanks for
#: everything but letters, digits and points. A sentence is known by the words
#: it contains, as names and dates around them vary; a bar stands for its end.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "mit_warranty": "the software is provided as is without warranty of any kind",
    "mit_name": "mit license",
    "mit_name_short": "mit licensed",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose",
    "isc_warranty": "the software is provided as is and the author disclaims all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_names": "used to endorse or promote products derived from this software",
    "bsd_warranty": "this software is provided by the copyright holders and contributors as is",
    "apache_2": "the apache license version 2.0",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_warranty": "distributed under the license is distributed on an as is basis",
    "lgpl_3_later": "gnu lesser general public license as published by the free software "
                    "foundation either version 3 of the license or at your option any later version",
    "lgpl_21_later": "gnu lesser general public license as published by the free software "
                     "foundation either version 2.1 of the license or at your option any later "
                     "version",
    "agpl_3_later": "gnu affero general public license as published by the free software "
                    "foundation either version 3 of the license or at your option any later version",
    "gpl_3_later": "gnu general public license as published by the free software foundation "
                   "either version 3 of the license or at your option any later version",
    "gpl_2_later": "gnu general public license as published by the free software foundation "
                   "either version 2 of the license or at your option any later version",
    "gpl_warranty": "see the gnu general public license for more details",
    "gpl_3": "gnu general public license version 3",
    "gpl_2": "gnu general public license version 2",
    "lgpl_3": "gnu lesser general public license version 3",
    "agpl_3": "gnu affero general public license version 3",
    "mpl_2": "subject to the terms of the mozilla public license v. 2.0",
    "cc_by_nc_sa_4": "licensed under cc by nc sa 4.0",
    "cc_by_nc_nd_4": "licensed under cc by nc nd 4.0",
    "cc_by_nc_4": "licensed under cc by nc 4.0",
    "cc_by_sa_4": "licensed under cc by sa 4.0",
    "cc_by_nd_4": "licensed under cc by nd 4.0",
    "cc_by_4": "licensed under cc by 4.0",
    "cc_by_long_4": "licensed under a creative commons attribution 4.0 international license",
    "unlicense": "free and unencumbered software released into the public domain",
    "rights_reserved": "all rights reserved |",
}

#: Short names, normalised like sentences, and their SPDX identifiers. A name
#: that begins with another one stands before it.
GPL_NAMES = {f"{name}v{version}{words}": f"{name.upper()}-{full}-{kind}"
             for name, version, full in [("gpl", "2", "2.0"), ("gpl", "3", "3.0"),
                                         ("lgpl", "2.1", "2.1"), ("lgpl", "3", "3.0"),
                                         ("agpl", "3", "3.0")]
             for words, kind in [(" or later", "or-later"), ("", "only")]}
TAG_NAMES = {name.lower().replace("-", " "): name for name in [
    "MIT-0", "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "0BSD", "MPL-2.0",
    "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC-BY-ND-4.0",
    "CC-BY-4.0", "CC0-1.0", "BSL-1.0", "Zlib", "Unlicense"]}
SENTENCES |= {name: name for name in GPL_NAMES}
SENTENCES |= {f"license is {name}": f"license is {name}" for name in TAG_NAMES}

#: Licence rules in the order they apply: the licence's SPDX identifier and the
#: known sentences that follow each other in its notice.
RULES = [
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names", "bsd_warranty"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_warranty"]),
    ("MIT", ["mit_name", "mit_grant", "mit_notice", "mit_warranty"]),
    ("MIT", ["mit_grant", "mit_notice", "mit_warranty"]),
    ("ISC", ["isc_grant", "isc_warranty"]),
    ("Apache-2.0", ["apache_2", "apache_copy", "apache_warranty"]),
    ("GPL-3.0-or-later", ["gpl_3_later", "gpl_warranty"]),
    ("GPL-2.0-or-later", ["gpl_2_later", "gpl_warranty"]),
    ("LGPL-3.0-or-later", ["lgpl_3_later"]),
    ("LGPL-2.1-or-later", ["lgpl_21_later"]),
    ("AGPL-3.0-or-later", ["agpl_3_later"]),
    ("GPL-3.0-or-later", ["gpl_3_later"]),
    ("GPL-2.0-or-later", ["gpl_2_later"]),
    ("Apache-2.0", ["apache_2"]),
    ("MIT", ["mit_name"]),
    ("MIT", ["mit_name_short"]),
    ("GPL-3.0-only", ["gpl_3"]),
    ("GPL-2.0-only", ["gpl_2"]),
    ("LGPL-3.0-only", ["lgpl_3"]),
    ("AGPL-3.0-only", ["agpl_3"]),
    ("MPL-2.0", ["mpl_2"]),
    ("CC-BY-NC-SA-4.0", ["cc_by_nc_sa_4"]),
    ("CC-BY-NC-ND-4.0", ["cc_by_nc_nd_4"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_4"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_4"]),
    ("CC-BY-ND-4.0", ["cc_by_nd_4"]),
    ("CC-BY-4.0", ["cc_by_4"]),
    ("CC-BY-4.0", ["cc_by_long_4"]),
    ("Unlicense", ["unlicense"]),
]
#: Full notices often reserve all rights first and then grant them.
RULES = [(name, ["rights_reserved", *sentences]) for name, sentences in RULES
         if sentences[0].endswith("_grant")] + RULES
for _names, _tag in ((GPL_NAMES, ""), (TAG_NAMES, "license is ")):
    RULES += [(licence, [_tag + name] + [_tag + other for other in _names
                                         if name.startswith(f"{other} ")])
              for name, licence in _names.items()]
RULES.append(("LicenseRef-All-Rights-Reserved", ["rights_reserved"]))

#: Every known sentence holds one of these, so other texts need no closer look.
SIGNALS = ["licen", "permission", "redistribution", "warrant", "copyright", "public domain",
           "endorse or promote", "rights reserved", "gpl"]

#: Spellings made alike before a text is cut into sentences: "GPL-3.0+" and "GPL
#: v3 or later", each licence of an SPDX expression, and a tag with its value.
SPELLINGS = [
    (r"\b([al]?gpl)[ -]?v?(\d(?:\.[1-9])?)(?:\.0)?(?![\w.]*\d)", "$1v$2"),
    (r"(gplv[\d.]+)\+", "$1 or later"),
    (r"\)?[ \t](?:or|and|with)[ \t]+\(?(?<=spdx-license-identifier:[^\n]{0,200})(?!later)",
     " spdx-license-identifier: "),
    (r"(?:spdx-license-identifier|\blicen[cs]e)[ \t]*:", " license is "),
]


def _signalled(text: Column) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(signal)) for signal in SIGNALS])


def _sentences(text: Column) -> Column:
    """Normalised sentences, each between blanks and with a bar at its end, wherever its lines break."""
    plain = reduce(lambda t, change: F.regexp_replace(t, *change), SPELLINGS, F.lower(text))
    # A blank line ends a sentence; comment marks and other signs separate words.
    ended = F.regexp_replace(plain, r"\n[\s#*/;-]*\n", ". ")
    parts = F.split(ended, r"[.:;!?](?=\s|$)")
    return F.transform(parts, lambda s: F.concat(
        F.lit(" "), F.trim(F.regexp_replace(F.regexp_replace(s, "licence", "license"),
                                            r"[^\p{L}\p{N}.]+", " ")), F.lit(" | ")))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licence notices of their whole texts.

    Adds ``licences`` (SPDX identifiers, each once, in the order of the
    rules; reserved rights without a grant are a ``LicenseRef-``), ``licence_sentences`` (identifiers of the known sentences, in the
    order of the text) and ``unknown_statements`` (sentences that speak of a
    licence but are not known, for a person to read). Texts without a notice,
    and null ones, get empty lists. Every row stays; columns of these names
    are replaced.
    """
    known = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {words} ").alias("words"))
                      for name, words in SENTENCES.items()])
    body = F.col(f"`{text}`")
    own = F.filter(F.when(_signalled(F.lower(body)), _sentences(body)), _signalled)
    named = F.transform(own, lambda s: F.filter(known, lambda k: F.contains(s, k.words)))
    out = (docs.withColumn("_named", named)
               .withColumn("licence_sentences", F.coalesce(
                   F.transform(F.flatten("_named"), lambda k: k["name"]), F.array().cast("array<string>")))
               .withColumn("unknown_statements", F.coalesce(F.size(F.filter(
                   "_named", lambda k: F.size(k) == 0)), F.lit(0))))
    # Each rule marks what it found and leaves a gap that no other rule spans.
    out = out.withColumn("_rest", F.concat(F.lit("|"), F.array_join("licence_sentences", "||"),
                                           F.lit("|")))
    found = F.array().cast("array<string>")
    rest = F.struct(F.col("_rest").alias("rest"), found.alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"),
                               F.lit("".join(f"|{s}|" for s in sentences)).alias("sentences"))
                      for name, sentences in RULES])
    read = F.aggregate(rules, rest, lambda done, rule: F.when(
        F.contains(done.rest, rule.sentences), F.struct(
            F.replace(done.rest, rule.sentences, F.lit("||")).alias("rest"),
            F.array_union(done.found, F.array(rule["name"])).alias("found"))).otherwise(done),
        lambda done: done.found)
    return (out.withColumn("licences", F.when(F.size("licence_sentences") > 0, read)
                                        .otherwise(F.array().cast("array<string>")))
               .drop("_named", "_rest"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in every document."""
    docs = read_table(prepare(spark), data_dir, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")

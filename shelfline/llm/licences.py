"""Licence recognition by rules over known licence sentences, in built-in expressions only.

A text is split into sentences, each sentence is normalised and looked up in a
small catalogue of sentences that licences are made of, and the sequence of
identifiers found is matched against ordered rules: a rule holds when its
sentences follow each other in that order, with nothing from another licence
between them.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import table_path

GNU = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license", "agpl": "gnu affero general public license"}
# Parts of the Creative Commons names, short and in words.
COMMONS = {"by": "attribution", "by-sa": "attribution sharealike", "by-nc": "attribution noncommercial", "by-nd": "attribution noderivatives",
           "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives"}


def _gnu_sentences(family: str, name: str) -> dict[str, list[str]]:
    """The sentences in which GNU licences differ: by their name, and by whether later versions count too."""
    openings = [start + "you can redistribute it and or modify it under the terms of the " + name
                for start in ("", "this program is free software ", "this library is free software ")]
    fsf, later = " as published by the free software foundation", " either version # of the license or at your option any later version"
    return {
        f"{family}-free": [o + fsf for o in openings],
        f"{family}-later-#": [o + fsf + later for o in openings],
        f"{family}-only-#": [o + end for o in openings for end in (" version #" + fsf, fsf + " version #", fsf + " version # of the license")],
        f"{family}-name-#": [start + name + version for start in ("", "licensed under the ", "this work is licensed under the ")
                             for version in (" version #", " v#")],
    }


def _commons_sentences(short: str, words: str) -> dict[str, list[str]]:
    return {f"cc-{short}-#": [start + name for start in ("licensed under ", "this work is licensed under ") for name in (
        f"cc {short.replace('-', ' ')} #", f"a creative commons {words} # international license", f"a creative commons {words} # unported license")]}


# Sentence identifiers and the wordings they stand for, cut at SENTENCE_END, lower-case and without punctuation.
# An identifier with "#" carries the first number of its sentence, the version.
SENTENCES = {
    "mit-name": ["released under the mit license", "licensed under the mit license", "the mit license", "mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "apache-name-#": ["licensed under the apache license version #", "licensed under the apache license version # the license", "apache license version #"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at"],
    "free-software": ["this program is free software", "this library is free software"],
    "later-#": ["either version # of the license or at your option any later version"],
    "hope": [f"this {what} is distributed in the hope that it will be useful but without any warranty" for what in ("program", "library")],
    "implied": ["without even the implied warranty of merchantability or fitness for a particular purpose"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-advert": ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "isc-grant": [f"permission to use copy modify and {also}distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies" for also in ("", "or ")],
    "0bsd-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions"],
    "mpl-form": ["this source code form is subject to the terms of the mozilla public license v"],
    "mpl-name-#": ["mozilla public license version #", "licensed under the mozilla public license version #"],
    "epl-name-#": ["eclipse public license version #", "eclipse public license v#", "licensed under the eclipse public license version #"],
    "boost-name-#": ["distributed under the boost software license version #", "boost software license version #"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "reserved": ["all rights reserved"],
}
for _family, _name in GNU.items():
    SENTENCES |= _gnu_sentences(_family, _name)
for _short, _words in COMMONS.items():
    SENTENCES |= _commons_sentences(_short, _words)

# Ordered rules, the more specific before those that they contain; "?" marks a sentence that may be missing.
RULES = [
    ("MIT", "mit-name? mit-grant mit-notice as-is?"),
    ("MIT", "mit-name"),
    ("Apache-#", "apache-name-# apache-comply apache-copy"),
    ("Apache-#", "apache-name-#"),
    *((family.upper() + licence, rule.replace("*", family)) for family in GNU for licence, rule in (
        ("-#-or-later", "free-software? *-free later-# hope? implied?"),
        ("-#-or-later", "free-software? *-later-# hope? implied?"),
        ("-#-only", "free-software? *-only-# hope? implied?"),
        ("", "free-software? *-free hope? implied?"),
        ("-#", "*-name-#"))),
    ("BSD-4-Clause", "bsd-grant bsd-source bsd-binary bsd-advert bsd-endorse"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("ISC", "isc-grant"),
    ("0BSD", "0bsd-grant"),
    ("Zlib", "zlib-grant"),
    ("MPL-2.0", "mpl-form"),
    ("MPL-#", "mpl-name-#"),
    ("EPL-#", "epl-name-#"),
    ("BSL-#", "boost-name-#"),
    ("Unlicense", "unlicense"),
    *((f"CC-{short.upper()}-#", f"cc-{short}-#") for short in COMMONS),
]
# Right before a licence these words are a formality; alone they say that there is none.
RESERVED = ("All-rights-reserved", "reserved")

# Sentences end at a line break that is followed by an empty line, or at a mark before white space.
SENTENCE_END = r"(?:[.!?;:]+(?=\s|$)|\n\s*\n)"
# Marks that make a line a comment, in front of a notice's lines.
COMMENT_MARK = r"(?m)^[\t\x20]*(?:/\*+|\*+/?|//+|#+|;+|--+|%+|<!--+)"
MENTION = r"(?i)licen[cs]e|copyright|redistribution|warrant|rights\s+reserved|permission|\bcc[ -]by|free\s+software|public\s+domain|advertising\s+materials"
# The one sentence that names the holder; a name such as "Inc." cuts it in two.
HOLDER = r"^(?:neither the names? of .+? )?nor the names of (?:its|any|other)(?: other)? contributors"
NUMBER = r"\d+(?:\.\d+)*"


def plain(sentence: Column) -> Column:
    """Lower case, numbers as ``#``, every other sign as one space."""
    numbered = F.regexp_replace(F.translate(F.lower(sentence), "#", " "), NUMBER, "#")
    words = F.trim(F.regexp_replace(numbered, r"[^\p{L}#]+", " "))
    return F.regexp_replace(words, HOLDER, "neither the name of the copyright holder nor the names of its contributors")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = F.create_map(*chain.from_iterable(
        (F.lit(wording), F.lit(name)) for name, wordings in SENTENCES.items() for wording in wordings))
    sentences = F.split(F.regexp_replace(text, COMMENT_MARK, ""), SENTENCE_END)
    telling = F.filter(sentences, lambda s: s.rlike(MENTION))
    version = lambda s: F.regexp_replace(F.regexp_extract(s, NUMBER, 0), r"^(\d+)$", "$1.0")
    named = lambda s: F.replace(F.element_at(known, plain(s)), F.lit("#"), version(s))
    # A notice may stand on a line of its own after text without a full stop, so the last line is tried as well.
    ids = F.transform(telling, lambda s: F.coalesce(named(s), named(F.substring_index(F.rtrim(s), "\n", -1))))
    return F.filter(ids, lambda x: x.isNotNull())


def _rule_pattern(rule: str) -> str:
    """A rule as a pattern over identifiers that are written as ``|identifier|``."""
    parts = [(item.rstrip("?").replace("#", r"[\d.]+"), item.endswith("?")) for item in rule.split()]
    return "".join(rf"(?:\|{name}\|)?" if optional else rf"\|{name}\|" for name, optional in parts)


def match_rules(ids: Column) -> Column:
    """Licences whose rule holds for a sequence of sentence identifiers, in the order of the text, without repeats.

    The rules are read as one pattern from left to right.  Sentences that made
    a rule hold are used up, so a rule it contains does not hold for them as well.
    """
    patterns = [(licence, r"(?:\|reserved\|)?" + _rule_pattern(rule)) for licence, rule in RULES] + [
        (RESERVED[0], _rule_pattern(RESERVED[1]))]
    line = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    held = F.regexp_extract_all(line, F.lit("|".join(f"(?:{pattern})" for _, pattern in patterns)), F.lit(0))

    def licence_of(part: Column) -> Column:
        version = F.regexp_extract(part, r"-([\d.]+)\|", 1)
        return F.coalesce(*(F.when(part.rlike(f"^{pattern}$"), F.replace(F.lit(licence), F.lit("#"), version)) for licence, pattern in patterns))

    return F.array_distinct(F.transform(held, licence_of))


def find_licences(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, sentence_ids, licences``; null and empty texts have neither."""
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")
    ids = documents.select("doc_id", F.when(text.rlike(MENTION), sentence_ids(text))
                           .otherwise(none).alias("sentence_ids"))
    return ids.select("doc_id", "sentence_ids", F.when(F.size("sentence_ids") > 0, match_rules(F.col("sentence_ids")))
                      .otherwise(none).alias("licences"))


def licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recognise the licences stated in every document."""
    return find_licences(spark.read.parquet(table_path(tables_dir, "documents")))

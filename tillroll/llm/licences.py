"""Find licence texts by digests of their canonical form.

Case, punctuation, white space, copyright lines and spelling variants do not matter
to a licence, so they are normalised away. What is left of a whole document, and of
each of its lines, is hashed and joined with the digests of known licences.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_columns

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third}THIS SOFTWARE IS PROVIDED BY THE {givers} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE {liable} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD = """3. Neither the name of the {owner} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

#: SPDX names and texts: short licences, and the notices by which works refer to longer ones.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _WARRANTY),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
""" + _WARRANTY),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

#: Spellings that mean the same, each with the one that stays.
SPELLINGS = [("licence", "license"), ("sublicence", "sublicense"), ("non infringement", "noninfringement"),
             ("merchantibility", "merchantability"), ("creative commons attribution", "cc by"), ("and or", "or"), ("https", "http"),
             ("59 temple place suite 330 boston ma 02111 1307 usa", "51 franklin street fifth floor boston ma 02110 1301 usa")]


#: Words that follow "copyright" where a line within a licence starts with it.
_WITHIN = ("holders?|notices?|and|laws?|owners?|ownership|lines?|disclaimer|permission|on|interests?|resulting|treaty|those|like|"
           "licen[cs]es?|if|is|are|also|statements?|patents?|or|of|in|to|for|doctrines|protection")
_COPYRIGHT_LINE = (r"(?m)^[^\w\n]*((copyright[^\w\n]*)?(\(c\)|©|[0-9]{4})|copyright[^\w\n]*yyyy|copyright by|all rights reserved"
                   rf"|copyright (?!({_WITHIN})\b)\p{{L}}).*$")
# Possessive repetitions (++ and *+) keep the time linear and the stack flat, however long the line.
_TITLE_LINE = (r"(?m)^[^\w\n]*+(the )?((mit|isc|x11|expat|bsd|0bsd|free|zero|new|modified|revised|simplified|[0-9]|clause)[^\w\n]++)++licen[cs]e"
               r"([^\w\n]++(mit|isc|x11|expat|bsd|0bsd))?[^\w\n]*+$")


def known_licences() -> list[tuple[str, str]]:
    """Names and texts of KNOWN, the BSD licences in their usual wordings, and the long licences with and without their appendix."""
    found = list(KNOWN)
    for givers, liable, owner in (("COPYRIGHT HOLDERS", "COPYRIGHT HOLDER", "copyright holder"), ("COPYRIGHT HOLDERS", "COPYRIGHT OWNER", "copyright holder"),
                                  ("REGENTS", "REGENTS", "University")):
        for name, third in (("BSD-2-Clause", ""), ("BSD-3-Clause", _BSD_THIRD.format(owner=owner))):
            text = _BSD.format(third=third, givers=givers, liable=liable)
            found += [(name, text), (name, re.sub(r"(?m)^[123]\. ", "* ", text))]
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(path.stem, text), (path.stem, terms + end), (path.stem, terms)]
    return found


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without copyright lines and short licences' titles, and with one spelling each; lines stay apart."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, _TITLE_LINE, "")
    out = F.trim(F.regexp_replace(F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), r" ?\n\s*+", "\n"), F.lit(" \n"))
    for other, usual in SPELLINGS:
        out = F.replace(out, F.lit(other), F.lit(usual))
    return out


def _digest(text: Column) -> Column:
    return F.sha2(F.replace(text, F.lit("\n"), F.lit(" ")), 256)


def find_licences(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, licence, notices) for each row, given (licence, text) of ``known``.

    ``licence`` is the licence that the whole text is, or null; ``notices`` are the
    licences that lines of it are, sorted. Null and empty texts have neither. Rows may
    repeat. Copies of a text in ``known`` count once, by their first name.
    """
    known = (known.select(_digest(canonical(F.col("text"))).alias("digest"), "licence")
             .where(F.col("digest") != F.sha2(F.lit(""), 256)).groupBy("digest").agg(F.min("licence").alias("found")))
    rows = docs.select(F.struct(F.monotonically_increasing_id(), F.col(id_column).alias("id")).alias("row"),
                       canonical(F.col(text_column)).alias("text"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), _digest(F.col("text")).alias("digest")))
    lines = F.transform(F.array_distinct(F.split("text", "\n")), lambda x: F.struct(F.lit(False).alias("whole"), _digest(x).alias("digest")))
    units = rows.select("row", F.inline(F.concat(whole, lines)))
    return (units.join(known, "digest", "left").groupBy("row")
            .agg(F.max(F.when(F.col("whole"), F.col("found"))).alias("licence"),
                 F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("found")))).alias("notices"))
            .select(F.col("row.id").alias(id_column), "licence", "notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents, by the known texts above."""
    return find_licences(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                         spark.createDataFrame(known_licences(), "licence string, text string"))

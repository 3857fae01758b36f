"""Licences in documents, found by the digest of their normalised text.

Licence texts are copied word for word but not letter for letter: line breaks,
quotes, case and the holder's copyright line differ.  Normalising takes such
differences out, after which a whole text either is a known licence or isn't.
Looked up are each document as a whole and each of its lines, since a notice
usually stands on a line of its own.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.tables import read_table

# Known digests, about 100 bytes each, that may be sent to all executors; more are joined by a shuffle.
SENT_DIGESTS = 100_000
# Spellings that mean the same in a licence, each with the one that is kept.
SPELLINGS = (
    ("licenc", "licens"), ("sub-licens", "sublicens"), ("acknowledgement", "acknowledgment"), ("authoris", "authoriz"),
    ("favour", "favor"), ("organis", "organiz"), ("merchantibility", "merchantability"), ("noninfringement", "non-infringement"),
    ("non-commercial", "noncommercial"), ("https:", "http:"), ("version 2.0", "version 2"), ("version 3.0", "version 3"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

# Licences whose full text is in licence_texts/, and what notices call them.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL, version 3", "GPLv3"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL, version 3", "LGPLv3"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
}
NOTICES = ("Licensed under the {}.", "Released under the {}.", "Distributed under the {}.", "This work is licensed under the {}.",
           "Licensed under {}.", "This work is licensed under {}.")
# Where the Free Software Foundation was when a copy of its licences was printed.
_ADDRESS = r"51 Franklin Street, Fifth Floor, Boston, MA +02110-1301 +USA"
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")

RESERVED = "Proprietary"
# Licence and a text or notice that stands for it; a caller can pass a longer table.
KNOWN = (
    ("MIT", _MIT),
    ("MIT", f"MIT License\n\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n\n{_MIT}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", f"ISC License\n\n{_ISC}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    (RESERVED, "All rights reserved."),
)


def _bsd_texts(text: str) -> list[tuple[str, str]]:
    """The BSD licences with two and three clauses, for the university and for any other holder."""
    text = text[text.index("Redistribution and use") :]
    out = []
    for holder, holders, liable in (("University", "REGENTS", "REGENTS"), ("copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"),
                                    ("copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT OWNER")):
        three = text.replace("name of the University", f"name of the {holder}").replace(
            "BY THE REGENTS", f"BY THE {holders}").replace("SHALL THE REGENTS", f"SHALL THE {liable}")
        two = re.sub(r"(?s)3\. Neither.*?permission\.", "", three)
        for name, body in (("BSD-3-Clause", three), ("BSD-2-Clause", two)):
            for clauses in (body, re.sub(r"(?m)^\d\. ", "* ", body)):
                for title in ("", f"{NAMES[name][0]}\n\n"):
                    out += [(name, title + clauses), (name, f"{title}All rights reserved.\n\n{clauses}")]
    return out


def full_texts() -> list[tuple[str, str]]:
    """Every stored licence in the forms it is copied in: with and without its appendix, and with each address."""
    out = []
    for name in NAMES:
        if name == "BSD-2-Clause":
            continue
        text = (files("starmart.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8")
        if name == "BSD-3-Clause":
            out += _bsd_texts(text)
            continue
        end = "END OF TERMS AND CONDITIONS"
        forms = [text] + ([text.split(end)[0], text.split(end)[0] + end] if end in text else [])
        out += [(name, form) for form in forms]
        if re.search(_ADDRESS, text):
            out += [(name, re.sub(_ADDRESS, address, form)) for form in forms for address in _ADDRESSES]
    return out


def normalised(text: Column) -> Column:
    """Lower-cased words without copyright lines and punctuation, in one spelling."""
    text = F.regexp_replace(F.lower(text), r"(?m)^\W*(?:copyright|\(c\)|©)\W*(?:\(c\)|©|\d|by\b|the\b|\p{L}+ \d).*$", " ")
    for other, kept in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(kept))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def licence_digest(text: Column) -> Column:
    """Digest of the normalised text.

    It is never null, or else Spark would compute it a second time to leave nulls out of the join.
    """
    return F.coalesce(F.sha2(normalised(text).cast("binary"), 256), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """``license, text``: full texts of common licences and the notices that name them."""
    notices = [(name, notice.format(called)) for name, names in NAMES.items() for called in names for notice in NOTICES]
    notices += [(name, f"SPDX-License-Identifier: {name}{end}") for name in NAMES for end in ("", "-only", "-or-later")
                if not end or "GPL" in name]
    return spark.createDataFrame([*KNOWN, *notices, *full_texts()], "license string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, license, whole_text, notices`` for every licence found in a document.

    ``known`` has the columns ``license, text``.  ``whole_text`` says whether
    the document as a whole is the licence, ``notices`` on how many of its
    lines it stands.  Null and empty texts have none.  Findings of rows with
    equal ids are added up.  Where an open licence is found, a notice that
    reserves all rights belongs to it and is left out.  Other columns are
    ignored.
    """
    known = known.where(normalised(F.col("text")) != "")
    digests = known.select("license", licence_digest(F.col("text")).alias("digest")).distinct()
    if digests.count() <= SENT_DIGESTS:
        digests = F.broadcast(digests)
    text = F.col(f"`{text_col}`").cast("string")
    # The whole text comes first, at place 0, then its lines.
    units = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.posexplode(F.concat(F.array(text), F.split(text, "\r?\n"))).alias("place", "unit"))
    found = units.select("doc_id", "place", licence_digest(F.col("unit")).alias("digest")).join(digests, "digest")
    each = found.groupBy("doc_id", "license").agg(F.max(F.col("place") == 0).alias("whole_text"),
                                                  F.count_if(F.col("place") > 0).alias("notices"))
    is_open = F.col("license") != RESERVED
    return each.withColumn("_open", F.max(is_open).over(Window.partitionBy("doc_id"))).where(is_open | ~F.col("_open")).drop("_open")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that stands in a document."""
    return find_licences(read_table(spark, folder, "documents"), known_licences(spark))

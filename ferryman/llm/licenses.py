"""License scan by canonical digests.

A license text and its copies differ in case, punctuation, copyright lines and spelling. The
canonical form removes those differences, and its SHA-256 digest then identifies the text by an
equality join. A whole document, each of its paragraphs and each of its lines are looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryman.llm.text import read_documents

# Spellings that license matching treats as equal, in canonical form (single spaces, no punctuation).
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "sub licence": "sublicense", "non infringement": "noninfringement", "non commercial": "noncommercial",
    "organisation": "organization", "copyright owner": "copyright holder", "per cent": "percent",
    "whilst": "while", "wilful": "willful", "v 1": "version 1", "v 2": "version 2", "v 3": "version 3",
    "v 4": "version 4", "v1": "version 1", "v2": "version 2", "v3": "version 3", "v4": "version 4",
    "http": "https",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Texts of short public licenses.
FULL_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + """, provided that the above copyright notice and this permission notice appear in all
copies.
""" + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + ".\n" + _ISC_DISCLAIMER,
}

# Names under which notices refer to licenses.
NOTICE_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
} | {f"CC-{kind}-{version}": [f"CC {kind} {version}", f"Creative Commons {name} {version}",
                              f"Creative Commons {name} {version} International License"]
     for version in ("3.0", "4.0")
     for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))}
NOTICE_FORMS = ("{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
                "This work is licensed under {}", "This work is licensed under the {}",
                "This work is licensed under a {}", "Distributed under the {}", "Available under the {}",
                "This project is licensed under the {}", "This software is licensed under the {}")
RIGHTS_RESERVED = "All rights reserved"

# A line that states who holds the copyright. Clauses "(c)" and lines of prose that happen to begin with the
# word "copyright" are none, so that a text has one digest however its lines are wrapped.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:(?i:copyright)[ \t:]*(?:\((?i:c)\)|[©\d\[<{]|(?i:by\b))"
                  r"|Copyright (?!(?i:holder|owner|licen|notice|law|act))\p{Lu}"
                  r"|\((?i:c)\)[ \t]*(?:(?i:copyright)|[\d\[<{])|©).*$")

# SHA-256 of the canonical form of long licenses, without their texts.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "4a6318c7afd8feed8c4463ea5ae0f2f609d433928a8b17f31104c8e7743de2c5",
    "GPL-1.0": "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",
    "GPL-2.0": "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
    "GPL-3.0": "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68",
    "LGPL-2.0": "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
    "LGPL-2.1": "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
    "LGPL-3.0": "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    "MPL-1.1": "26ba73e836ecb04fe87d5eca80ca27cff1afa2d7683455be1517bd23b8d27986",
    "MPL-2.0": "4544af666fc42fe3ea03e86d5db9fef4f4c41c50c15f04550119fdb67822747b",
    "CC0-1.0": "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e",
    "GFDL-1.2": "5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71",
    "GFDL-1.3": "93d6108daecdddc5f284cf8f2512fb0d72f6e9ee12381feb9704ba194b00c3e6",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text, digest) of the built-in licenses and notices; long licenses have a digest only."""
    rows = list(FULL_TEXTS.items()) + [("LicenseRef-all-rights-reserved", RIGHTS_RESERVED)]
    rows += [(license_id, form.format(name)) for license_id, names in NOTICE_NAMES.items()
             for name in names for form in NOTICE_FORMS]
    rows = [(*row, None) for row in rows] + [(name, None, digest) for name, digest in FULL_TEXT_DIGESTS.items()]
    return spark.createDataFrame(rows, "license string, text string, digest string")


def _over_lines(words: str) -> str:
    """A pattern for words that may stand on two lines."""
    return words.replace(" ", r"(?: ?\n ?| )")


def canonical_lines(text: Column) -> Column:
    """``text`` in canonical form, with its line breaks kept."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    plain = F.regexp_replace(F.regexp_replace(plain, "&", " and "), r"[^\p{L}\p{N}\n]+", " ")
    pattern = r"\b(" + "|".join(map(_over_lines, sorted(EQUIVALENT_SPELLINGS, key=len, reverse=True))) + r")\b"
    respelled = reduce(lambda c, pair: F.regexp_replace(c, rf"\b{_over_lines(pair[0])}\b", pair[1]),
                       EQUIVALENT_SPELLINGS.items(), plain)
    return F.when(F.regexp_like(plain, F.lit(pattern)), respelled).otherwise(plain)


def _digest(text: Column) -> Column:
    """Digest of canonical text; a statement of reserved rights counts only where it stands alone."""
    joined = F.trim(F.regexp_replace(text, r"\s+", " "))
    rest = F.trim(F.regexp_replace(F.regexp_replace(joined, r"\ball rights reserved\b", ""), " +", " "))
    return F.sha2(F.when(rest == "", joined).otherwise(rest), 256)


def text_digest(text: Column) -> Column:
    """The digest by which a license text is known."""
    return _digest(canonical_lines(text))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The known licenses that documents hold.

    ``docs`` has doc_id and text, ``known`` has license, text and the digest of those without a text; other
    columns are ignored. Returns
    doc_id, license, scope ("text", "paragraph" or "line": the largest unit that equals the license)
    and n (how many such units). Documents without a known license have no row, as have null and
    empty texts. Rows that share a doc_id are counted together.
    """
    digests = known.select("license", F.when(F.trim("text") != "", text_digest(F.col("text")))
                           .otherwise(F.col("digest")).alias("digest")).distinct()
    text = F.col("_plain")
    units = lambda name, parts: F.transform(
        F.filter(parts, lambda part: F.trim(part) != ""),
        lambda part: F.struct(F.lit(name).alias("scope"), _digest(part).alias("digest")))
    found = (docs.where(F.length("text") > 0).select("doc_id", canonical_lines(F.col("text")).alias("_plain"))
             .select("doc_id", F.explode(F.concat(
                 units(0, F.array(text)),
                 units(1, F.split(text, r"\n[ \n]*\n")),
                 units(2, F.split(text, "\n")))).alias("unit"))
             .select("doc_id", "unit.scope", "unit.digest")
             .join(digests, "digest")
             .groupBy("doc_id", "license", "scope").agg(F.count(F.lit(1)).alias("n")))
    return (found.groupBy("doc_id", "license")
            .agg(F.min(F.struct("scope", "n")).alias("_largest"))
            .select("doc_id", "license",
                    F.element_at(F.array(*map(F.lit, ("text", "paragraph", "line"))), F.col("_largest.scope") + 1)
                    .alias("scope"), F.col("_largest.n").alias("n")))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built-in licenses and notices found in all documents."""
    return find_licenses(read_documents(spark, tables_dir), known_licenses(spark))

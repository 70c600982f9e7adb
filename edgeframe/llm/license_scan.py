"""Find known licences by the digest of their canonical text.

Case, punctuation, copyright lines and equivalent spellings don't matter: both
the known licences and the scanned texts are brought into one canonical form and
hashed. A whole text is looked up, and so is each of its lines, which finds the
one-line notices that documents carry. Digests meet in a hash join; the texts
themselves are never compared or shuffled.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.columns import computed_once

#: One-line notices by SPDX identifier. Full texts stand in ``licenses``, in files named by their identifiers.
NOTICES: tuple[tuple[str, str], ...] = (
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
)

#: A string that must occur, a pattern and its replacement, applied in order to
#: lower-case text whose punctuation is gone. The string spares most texts the pattern.
SPELLINGS: tuple[tuple[str, str, str], ...] = (
    ("licence", r"\blicence", "license"),
    ("sub license", r"\bsub license", "sublicense"),
    ("non ", r"\bnon (infringement|commercial)", "non$1"),
    ("copyright owner", r"\bcopyright owner", "copyright holder"),
    (
        "ed under ",
        r"\b(?:this (?:work|software|file|project|text) is )?(?:licensed|released|distributed|published) under (?:the terms of )?(?:the )?",
        "licensed under ",
    ),
    ("creative commons attribution", r"\bcreative commons attribution\b", "cc by"),
    ("license v", r"\blicense (?:version |v)([0-9])", "license $1"),
    ("https", r"\bhttps\b", "http"),
)
#: Lines that name a holder: with a year, a sign, a blank to fill in, or a capitalised name after "Copyright".
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©]*(?:(?:(?i:copyright|c\))|©)[^\n]*\b(?:19|20)[0-9]{2}\b[^\n]*"
    r"|(?i:copyright)[ :]*(?:(?i:\(c\))|[©\[{<])[^\n]*|©[^\n]*|Copyright (?:by )?\p{Lu}[^\n]*)$"
    r"|^\W*(?i:all rights reserved)\W*$"
)
COPYRIGHT_SIGNS = ("opyright", "OPYRIGHT", "©", "c)", "C)", "ights reserved", "RIGHTS RESERVED")  # such lines hold one of these
#: A line with the name of a licence whose text doesn't begin with its name.
TITLE_LINE = r"(?m)^ ?(?:the )?(?:mit|isc|expat|(?:new |modified |revised |simplified )?bsd(?: [23] clause)?(?: new or revised| simplified)?) license(?: mit| isc)? ?$"


def _replaced(form: str, needed: tuple[str, ...], pattern: str, by: str) -> Column:
    """Replace ``pattern`` where the text holds one of ``needed``; the look for these spares most texts the pattern."""
    held = reduce(lambda a, b: a | b, [F.contains(F.col(form), F.lit(n)) for n in needed])
    return F.when(held, F.regexp_replace(form, pattern, by)).otherwise(F.col(form))


def with_canonical(texts: DataFrame, text: str = "text", form: str = "form") -> DataFrame:
    """Add the canonical form of a text; line breaks stay, so that lines can be looked up on their own."""
    texts = texts.withColumn(form, F.col(text))
    texts = texts.withColumn(form, F.lower(_replaced(form, COPYRIGHT_SIGNS, COPYRIGHT_LINE, "")))
    texts = texts.withColumn(form, F.regexp_replace(form, r"[^\p{L}\p{N}\n]+", " "))
    for needed, pattern, spelling in SPELLINGS:
        texts = texts.withColumn(form, _replaced(form, (needed,), pattern, spelling))
    texts = texts.withColumn(form, _replaced(form, (" license",), TITLE_LINE, ""))
    return texts.withColumn(form, computed_once(F.col(form)))


def digest(form: Column) -> Column:
    """Digest of a canonical form without line breaks, whatever its outer spaces; null if it is blank."""
    return F.sha2(F.nullif(F.trim(form), F.lit("")), 256)


def one_line(form: Column) -> Column:
    return F.regexp_replace(form, r" *\n[ \n]*", " ")


def full_texts() -> list[tuple[str, str]]:
    """The published texts that come with this package, by SPDX identifier."""
    files = (resources.files("edgeframe.llm") / "licenses").iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``license`` of the known texts and notices, built without leaving the JVM."""
    licenses = [*full_texts(), *NOTICES] if licenses is None else licenses
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in licenses]))
    return with_canonical(spark.range(1).select(rows)).select(digest(one_line(F.col("form"))).alias("digest"), "license").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences in ``docs`` (doc_id, text): one row per document, licence and scope.

    ``scope`` is ``text`` when the whole text is the licence and ``line`` when
    single lines are; ``matches`` counts them. Null and blank texts match
    nothing. Other columns of ``docs`` are ignored; repeated doc_ids, null ones
    too, are reported together.
    """
    forms = with_canonical(docs.where("text IS NOT NULL").select("doc_id", "text")).select("doc_id", "form")
    line = F.transform(F.split("form", "\n"), lambda x: F.struct(F.lit("line").alias("scope"), digest(x).alias("digest")))
    whole = F.array(F.struct(F.lit("text").alias("scope"), digest(one_line(F.col("form"))).alias("digest")))
    parts = F.when(F.contains("form", F.lit("\n")), F.concat(whole, line)).otherwise(whole)
    found = forms.select("doc_id", F.inline(parts)).where("digest IS NOT NULL").join(known, "digest")
    return found.groupBy("doc_id", "license", "scope").agg(F.count("*").alias("matches"))

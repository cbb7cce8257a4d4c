"""Find licence texts and notices by the digest of their canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings don't
change a licence, so they are normalised away; what is left is compared as a
whole by its digest. Plain column expressions, nothing leaves the JVM.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfleet.llm.workers import stored

# Files named by licence, with "_" before what tells two wordings of one licence
# apart. The first paragraph of each is the licence's title.
LICENSE_TEXTS = Path(__file__).with_name("licenses")

# Other titles that copies of a licence carry.
TITLES = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "New BSD License", "BSD License"],
    "ISC": ["The ISC License", "ISC License (ISC)"],
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "Zlib": ["The zlib License", "zlib/libpng License"],
}

# The GNU licences hold their publisher's address, which has changed.
ADDRESS = r"51 Franklin St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]
# What follows these words tells how to apply the licence; many copies end here.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Sentences by which works name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
}

# Spellings that stand for one another in licences, with the one that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "licence": "license",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "sub license": "sublicense",
}

COPYRIGHT_LINE = r"(?m)^[ \t]*(?:copyright\b(?=.*(?:[0-9]{4}|\(c\)|©))|\(c\)|©|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """The words of a text in lower case and one spelling, without its copyright lines; null is empty."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for spelling, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(kept))
    return plain


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form. Never null, which spares a join from computing it once more to test it."""
    return F.coalesce(F.sha2(canonical(text).cast("binary"), 256), F.lit(""))


def license_forms(name: str, text: str) -> set[str]:
    """The forms in which a licence text is passed on: with and without its title, its appendix and its blanks."""
    title, body = text.split("\n\n", 1)
    bodies = {body, re.sub(r"(?m)^.*\[yyyy\].*$", "", body)}
    if END_OF_TERMS in body:
        bodies.add(body.partition(END_OF_TERMS)[0] + END_OF_TERMS)
    if name.startswith("BSD"):  # its conditions are numbered or marked by signs
        bodies.add(re.sub(r"(?m)^[0-9]\.", "*", body))
    bodies |= {re.sub(ADDRESS, address, body) for body in bodies for address in ADDRESSES}
    return {f"{head}\n\n{body}" for head in ("", title, *TITLES.get(name, [])) for body in bodies}


def known_licenses(spark: SparkSession) -> DataFrame:
    """license_id, text: the licence texts and notices that come with the library."""
    files = [(path.stem.partition("_")[0], path.read_text("utf-8")) for path in sorted(LICENSE_TEXTS.glob("*.txt"))]
    texts = [(name, form) for name, text in files for form in sorted(license_forms(name, text))]
    notices = [(name, notice) for name, own in NOTICES.items() for notice in own]
    return spark.createDataFrame(texts + notices, "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of each document: ``key``, text_digest, license_id and notices, one row per row of ``docs``.

    ``license_id`` names the licence that the whole text is; ``notices`` lists
    the licences that single lines of it are or name, sorted, each once. Both
    are null or empty for other texts, null and blank ones included. Of several
    known licences with one canonical form, the first by name counts. Rows with
    equal keys share their notices. ``known`` holds license_id and text; it is
    stored first, so that Spark sees its size and broadcasts it while it is small.
    """
    digests = stored(
        known.filter(canonical(F.col("text")) != "")
        .groupBy(canonical_digest(F.col("text")).alias("digest"))
        .agg(F.min("license_id").alias("license_id")),
        "known-licenses",
    )
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    whole = (
        rows.select("key", canonical_digest(F.col("text")).alias("digest"))
        .join(digests, "digest", "left")
        .select("key", F.col("digest").alias("text_digest"), "license_id")
    )
    # Equal lines of a document count once, so only one row a licence and task is dealt out.
    notices = (
        rows.select("key", F.explode(F.split("text", "\n")).alias("line"))
        .select("key", canonical_digest(F.col("line")).alias("digest"))
        .join(digests, "digest")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("license_id")).alias("notices"))
        .withColumnRenamed("key", "noticed")
    )
    return whole.join(notices, F.col("key").eqNullSafe(F.col("noticed")), "left").select(
        F.col("key").alias(key),
        "text_digest",
        "license_id",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
    )

"""Licence scan: texts, file headers and notice lines that are, word for word, a known licence."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.llm import tables
from feedrank.llm.license_texts import HEADERS, LICENSES

#: Spellings that licence matching treats as equal, and the one used here.
EQUIVALENT = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-infringement", "noninfringement"),
    ("non-commercial", "noncommercial"),
    ("per cent", "percent"),
    ("favour", "favor"),
    ("labour", "labor"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("organisation", "organization"),
    ("authoris", "authoriz"),
    ("https:", "http:"),
    ("&", " and "),
]
#: A line that names a copyright holder: the word or sign, then a sign, a year or a placeholder.
COPYRIGHT_LINE = re.compile(r"^[^\w(©\n]*(?:copyright|\(c\)|©)[ \t:]*(?:\(c\)|©|[0-9<\[{]).*$", re.M)
RIGHTS_LINE = re.compile(r"^[\W_]*all rights reserved[\W_]*$", re.M)
#: The number, letter or Roman numeral of a list item, and what stands before an item rather than before a wrapped word.
LIST_MARK = re.compile(r"^[^\w\n]*(?:[0-9]{1,2}(?:\.[0-9]{1,2})*|[a-z]|[ivx]{2,4})[.)]+[ \t]+(?=\S)", re.M)
BEFORE_ITEM = re.compile(r"(?:\A|[^\w\s]|\n\s*\n|\b(?:and|or))\s*\Z")
#: Where the Free Software Foundation was to be reached, which changed while its licences did not.
FOUNDATION_ADDRESS = re.compile(r"(?:51[\W_]+franklin|59[\W_]+temple|675[\W_]+mass)\b.{1,90}?\b0[0-9]{4}(?:-[0-9]{4})?(?:[\W_]+usa\b)?|<https?://fsf\.org/>", re.S)
WORDS = re.compile(r"[^\W_]+")


def _without_mark(found: re.Match) -> str:
    before = found.string[max(found.start() - 40, 0) : found.start()]
    return " " if BEFORE_ITEM.search(before) else found[0]


def digest(text: str) -> str:
    """SHA-256 of a text's lower-case words, in one spelling and without copyright lines and list numbers."""
    text = text.lower()
    if "copyright" in text or "(c)" in text or "©" in text:
        text = COPYRIGHT_LINE.sub("", text)
    if "all rights reserved" in text:
        text = RIGHTS_LINE.sub("", text)
    if "free software foundation" in text:
        text = FOUNDATION_ADDRESS.sub("", text)
    text = LIST_MARK.sub(_without_mark, text)
    for spelling, usual in EQUIVALENT:
        text = text.replace(spelling, usual)
    return hashlib.sha256(" ".join(WORDS.findall(text)).encode()).hexdigest()


def header_pattern(name: str, words: str) -> re.Pattern:
    """Finds a header's words in lower-case text, however they are wrapped or commented out."""
    run = r"[\W_]+".join(WORDS.findall(words.lower())).replace("license", "licen[sc]e")
    # "version 2 or later" is another licence than version 2 only.
    later = r"(?![\W_]+(?:of[\W_]+the[\W_]+licen[sc]e[\W_]+)?or\b)(?!\.[0-9])" if name.endswith("-only") else ""
    return re.compile(rf"\b{run}\b{later}")


def find_licenses(text: str, known: dict[str, list[str]], headers: list[tuple[str, re.Pattern]]) -> list[dict]:
    """license_id and line of each known licence: the whole text (line: None), its lines and its headers."""
    whole = known.get(digest(text), [])
    found = [{"license_id": name, "line": None} for name in whole]
    lower = text.lower()
    if "license" in lower or "licence" in lower:
        if "\n" in text:
            for k, line in enumerate(text.split("\n"), start=1):
                if "licen" in line.lower():
                    found += [{"license_id": name, "line": k} for name in known.get(digest(line), [])]
        if not whole:  # licences quote their own headers
            found += [{"license_id": name, "line": lower.count("\n", 0, x.start()) + 1} for name, header in headers for x in header.finditer(lower)]
    return found


def scan(docs: DataFrame, known: list[tuple[str, str]] = LICENSES, headers: list[tuple[str, str]] = HEADERS) -> DataFrame:
    """doc_id, license_id and line for each known licence found in a document.

    A licence is found where the whole text has its canonical digest (line is null), where one
    line that speaks of a licence does (line counts from 1), or where the words of a standard
    header begin.  Both the documents and ``known`` (identifier, text) are brought to the same
    canonical form; ``known`` and ``headers`` must be small enough to send to every executor.

    Null and empty texts match nothing.  Repeated rows and repeated lines are each reported.
    Columns other than doc_id and text are ignored.
    """
    names: dict[str, list[str]] = {}
    for name, value in sorted({(name, digest(text)) for name, text in known}):
        names.setdefault(value, []).append(name)
    patterns = [(name, header_pattern(name, words)) for name, words in headers]
    kind = pa.list_(pa.struct([("license_id", pa.string()), ("line", pa.int32())]))

    def find_all(text: pa.Array) -> pa.Array:
        return pa.array([find_licenses(x.as_py(), names, patterns) for x in text], kind)

    found = F.arrow_udf(find_all, "array<struct<license_id string, line int>>")
    return tables.texts(docs).where("text != ''").select("doc_id", F.explode(found("text")).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences in all documents."""
    return scan(tables.read(spark, tables_dir, "documents"))

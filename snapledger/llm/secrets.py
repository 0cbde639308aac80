"""Finding credentials by their form, and by how badly they compress.

A generated secret repeats nothing: neither the text around it nor any identifier that programmers
use. So each token-like string in a sensitive context is compressed by Zstandard, primed with a
dictionary of identifiers and with that surrounding text. It is reported if it still adds many bytes
for each of its characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, desc, explode, make_valid_utf8

from snapledger.llm.corpus import find_all_matches, select_texts

# Kinds that are known by their form: a pattern, the group that is the secret, and its least length.
SECRET_PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
NOVEL_KIND = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL_KIND)

# What marks a context as sensitive: words for credentials, and the user part of a URL.
SENSITIVE_KEYWORD_PATTERN = r"(?ai)pass|pwd|secret|token|key|auth|bearer|credential|private|signature|://[^/\s:]+:"
# Words in one case and without digits, which is not how keys are generated.
PLAIN_WORDS_PATTERN = r"[A-Z]?[a-z/_-]+|[A-Z/_-]+"
# A character of a generated string.
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
# A line end with its indentation, or an escaped one, whose "n" reads as part of the next string.
LINE_BREAK_PATTERN = r"(?:[ \t]*+(?:\r\n?|\n)[ \t]*+|(?:\\r)?\\(?=n))"
# Names made of several words, in snake, kebab or camel case.
IDENTIFIER_PATTERN = (
    r"\b[A-Za-z][a-z]{1,15}+(?:[_-][a-z]{2,16}+|[A-Z][a-z]{1,15}+){1,5}+\b"
)

# Words of which identifiers and placeholders are commonly made.
COMMON_WORDS = """
    access account address admin application argument attribute authentication authorization bucket
    buffer builder cache callback certificate change channel client cluster config configuration
    connection container content context controller create credentials current database default
    delete description development directory dummy element encoding encryption endpoint environment
    error example exception expiration factory field file filter format function generate handler
    header here identifier index insert instance interface internal length listener local location
    manager message method module name number object options parameter password path placeholder
    private process production profile project properties provider public refresh region replace
    repository request resource response result sample secret security server service session
    settings signature source storage stream string system target template test timeout token update
    user username validate value variable version your 0123456789 abcdefghijklmnopqrstuvwxyz
""".split()
MAX_IDENTIFIERS = 2_000
# Higher levels of Zstandard take longer and tell identifiers from keys no better.
COMPRESSION_LEVEL = 9

SPANS_DDL = "array<struct<kind: string, start: long, end: long, novelty: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("novelty", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class NoveltyConfig:
    """When a string counts as a secret though it has no known form.

    It has ``least_length`` characters or more, follows a sensitive word within ``cue_reach``
    characters, and adds ``least_bytes`` for each of its own to the compressed size of the
    ``context`` characters on either side. Random hexadecimal digits cannot add less than 0.5.

    The sensitive word also holds for all further parts that follow after only a dot or a line end,
    as in a signed token or a PEM key. The last line of such a key may be of any length. One of
    several parts also counts if it adds ``least_bytes`` without any context.
    """

    least_length: int = 16
    cue_reach: int = 48
    least_bytes: float = 0.7
    context: int = 512


class SecretFinder:
    """Finds the spans of one text at a time. Every task makes its own."""

    def __init__(self, identifiers: Sequence[str], settings: NoveltyConfig) -> None:
        self._settings = settings
        spellings = (
            spell(word)
            for spell in (str.upper, str.title, str)
            for word in COMMON_WORDS
        )
        primer = "_".join([*identifiers, *spellings]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            primer, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_content_size=False
        )
        long = rf"{TOKEN_CHAR_PATTERN}{{{settings.least_length},}}={{0,2}}"
        part = rf"{TOKEN_CHAR_PATTERN}++={{0,2}}"
        self._candidates = re.compile(long)
        self._further_parts = re.compile(rf"(?:\.{part}|{LINE_BREAK_PATTERN}{long})*+")
        self._last_line = re.compile(
            rf"{LINE_BREAK_PATTERN}({part}){LINE_BREAK_PATTERN}n?-----END"
        )
        self._sensitive = re.compile(SENSITIVE_KEYWORD_PATTERN)

    def spans(self, text: str) -> list[tuple[str, int, int, float]]:
        """The (kind, start, end, novelty) of all secrets, by start and then as in ``KINDS``."""
        found = [
            (kind, *match.span(), self.novelty(text, *match.span(group)))
            for kind, (pattern, group, least_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= least_length
        ]
        covered = bytearray(len(text))
        for _, start, end, _ in found:
            covered[start:end] = b"\1" * (end - start)
        for parts in self._suspects(text):
            for start, end in parts:
                if covered.find(0, start, end) < 0:
                    continue
                novelty = self.novelty(text, start, end)
                if novelty < self._settings.least_bytes and len(parts) > 1:
                    # The parts of a secret teach the compressor their alphabet, and so hide it.
                    novelty = self.novelty(text[start:end], 0, end - start)
                if novelty >= self._settings.least_bytes:
                    found.append((NOVEL_KIND, start, end, novelty))
        return sorted(found, key=lambda span: span[1])

    def novelty(self, text: str, start: int, end: int) -> float:
        """The compressed bytes that a string adds to its surroundings, for each of its characters.

        Its other occurrences are taken out first, as a secret that is stated twice is still one.
        """
        string = text[start:end]
        reach = self._settings.context
        before = text[max(start - reach, 0) : start]
        after = text[end : end + reach]
        context = (after + before).replace(string, "")
        alone, extended = (
            self._compressor.compress(each.encode())
            for each in (context, context + string)
        )
        return round((len(extended) - len(alone)) / len(string), 4)

    def _suspects(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """The parts of each long string in a sensitive context, other than plain words."""
        end = 0
        while first := self._candidates.search(text, end):
            start, end = first.span()
            if self._sensitive.search(text, start - self._settings.cue_reach, start):
                end = self._further_parts.match(text, end).end()
                strings = self._candidates.finditer(text, start, end)
                parts = [
                    each.span()
                    for each in strings
                    if not re.fullmatch(PLAIN_WORDS_PATTERN, each[0])
                ]
                if last_line := self._last_line.match(text, end):
                    parts.append(last_line.span(1))
                yield parts


def find_common_identifiers(docs: DataFrame, size: int = MAX_IDENTIFIERS) -> list[str]:
    """The ``size`` identifiers that most rows of the corpus use, among those used by several."""
    used = explode(
        array_distinct(find_all_matches(col("text"), IDENTIFIER_PATTERN))
    ).alias("identifier")
    counts = docs.select(used).groupBy("identifier").count().filter("count > 1")
    return [
        row.identifier for row in counts.orderBy(desc("count"), "identifier").take(size)
    ]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    settings: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Each row's ``doc_id`` and its ``spans`` of secrets. The secrets themselves are not returned.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the ``novelty``
    of its secret. One of a known form covers the whole match and is always reported; those of
    different forms may overlap. One of kind ``novel`` lies within no other. Spans that start
    together are in the order of ``KINDS``. ``identifiers``, as from ``common_identifiers``, extend
    the dictionary.

    A null or empty text has no spans; a long one is read whole. Repeated rows and rows without an
    id are scanned like any other, and no documents give no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(identifiers, settings)
        for batch in batches:
            spans = [finder.spans(text.as_py()) for text in batch["text"]]
            yield batch.select(["doc_id"]).append_column(
                "spans", pa.array(spans, _SPANS_ARROW_TYPE)
            )

    rows = select_texts(docs).select("doc_id", make_valid_utf8("text").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, spans {SPANS_DDL}")

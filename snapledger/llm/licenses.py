"""Licence scanning with a positional index of rare words.

Each template is indexed by its anchors: its words with the highest IDF in the corpus, plus the
rarest word in its key phrases. Each anchor hit in a text votes for a template start position. Where
enough of a template's anchors, or of its key phrase anchors, agree on a position, the key phrases
are verified there. Only DataFrame operations are used, and only the votes are shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from snapledger.llm.corpus import (
    DOCUMENT_KEYS,
    join_documents,
    lower_ascii,
    find_all_matches,
    select_texts,
)
from snapledger.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from snapledger.sources.workspace import checkpoint_to_scratch

# Digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

MAX_ANCHORS = 6
# Minimum IDF for an anchor, as a fraction of the highest IDF in its template.
ANCHOR_RARITY = 0.5
# Key phrases may extend this many words beyond a notice's expected span.
SLACK_WORDS = 4


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.3,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_key``, ``n_words`` and licence ``findings``.

    A finding has the zero-based ``start`` word, the template's ``label`` and ``is_name`` flag, and
    a ``score``: the IDF-weighted fraction of its anchors that agree on the start. Either this score
    or the equivalent for key phrase anchors alone must reach ``min_score``, so a notice shortened
    to its key phrases is still detected. Findings are sorted by these fields and may overlap.

    Null or empty texts have no words and no findings, and long texts are not truncated. Rows with
    the same id and text count as one document, and null ids are treated like any other id. Empty
    input produces an empty result.
    """
    tokenized_docs = select_texts(docs).select(
        *DOCUMENT_KEYS,
        find_all_matches(lower_ascii(col("text")), WORD_PATTERN).alias("words"),
    )
    postings = list(_build_postings(templates, _compute_idf(tokenized_docs, templates)))
    context_radius = max(posting["length"] for posting in postings) + SLACK_WORDS
    anchor_hits = _find_anchor_hits(
        col("words"), {posting["word"] for posting in postings}, context_radius
    )
    scanned_docs = checkpoint_to_scratch(
        tokenized_docs.select(
            *DOCUMENT_KEYS,
            size("words").cast("long").alias("n_words"),
            anchor_hits.alias("sites"),
        )
    )
    index = docs.sparkSession.createDataFrame(pa.Table.from_pylist(postings))
    votes = scanned_docs.select(*DOCUMENT_KEYS, inline("sites")).join(
        broadcast(index), "word"
    )
    word_counts = scanned_docs.select(*DOCUMENT_KEYS, "n_words").distinct()
    results = join_documents(
        word_counts, _match_templates(votes, context_radius, min_score), "left"
    )
    return results.withColumn("findings", coalesce("findings", array()))


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(
    tokenized_docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the IDF of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    matched_words = array_intersect("words", lit(vocabulary))
    counts = (
        tokenized_docs.select(explode(matched_words).alias("word"))
        .groupBy("word")
        .count()
    )
    doc_frequencies = Counter(dict(counts.collect()))
    num_docs = tokenized_docs.count()
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_frequencies[word]))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Iterator[dict]:
    """Yield one posting per template anchor, with its ``offset`` and normalised weight (``share``).

    Anchors inside a key phrase also record that phrase (``own_phrase``), their offset in it
    (``own_offset``), and their weight normalised over key phrase anchors only (``key_share``).
    """
    for template_id, template in enumerate(templates):
        words = _tokenize(template.text)
        phrases = [
            _tokenize(phrase_text)
            for phrase_text in template.key_phrases or [template.text]
        ]
        ranked_positions = sorted(range(len(words)), key=lambda pos: -idf[words[pos]])
        min_idf = ANCHOR_RARITY * idf[words[ranked_positions[0]]]
        rare_positions = [
            pos for pos in ranked_positions[:MAX_ANCHORS] if idf[words[pos]] >= min_idf
        ]
        phrase_index = _index_phrases_by_position(phrases, words)
        phrase_positions = [pos for pos in ranked_positions if pos in phrase_index]
        anchor_weights = {
            pos: idf[words[pos]] for pos in rare_positions + phrase_positions[:1]
        }
        total_phrase_weight = sum(
            anchor_weights.get(pos, 0) for pos in phrase_positions
        )
        for offset, weight in anchor_weights.items():
            anchor_phrase, phrase_offset = phrase_index.get(
                offset, ([words[offset]], 0)
            )
            yield {
                "word": words[offset],
                "offset": offset,
                "share": weight / sum(anchor_weights.values()),
                "key_share": (
                    weight / total_phrase_weight if offset in phrase_index else 0.0
                ),
                "own_phrase": anchor_phrase,
                "own_offset": phrase_offset,
                "template": template_id,
                "label": template.label,
                "length": len(words),
                "is_name": not template.key_phrases,
                "phrases": [" ".join(phrase) for phrase in phrases],
            }


def _index_phrases_by_position(
    phrases: Sequence[list[str]], words: list[str]
) -> dict[int, tuple]:
    """Map each word position covered by a phrase to that phrase and the word's offset in it."""
    return {
        pos: (phrase, pos - start)
        for phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
        for pos in range(start, start + len(phrase))
    }


def _find_anchor_hits(words: Column, anchors: set[str], context_radius: int) -> Column:
    """Return each anchor hit with its position and ``context_radius`` words on either side."""
    positions = transform(
        words, lambda word, pos: when(word.isin(*sorted(anchors)), pos)
    )

    def build_hit(pos: Column) -> Column:
        context = transform(
            sequence(pos - context_radius, pos + context_radius),
            lambda i: get(words, i),
        )
        return struct(
            pos.alias("place"), words[pos].alias("word"), context.alias("context")
        )

    return transform(array_compact(positions), build_hit)


def _match_templates(
    votes: DataFrame, context_radius: int, min_score: float
) -> DataFrame:
    """Verify key phrases, then aggregate votes into findings by their implied start position."""
    slack = when(col("is_name"), 0).otherwise(SLACK_WORDS)
    passage_start = context_radius + 1 - col("offset") - slack
    passage_length = col("length") + 2 * slack
    passage = _pad_with_spaces(
        array_join(
            F.slice("context", passage_start.cast("int"), passage_length.cast("int")),
            " ",
        )
    )
    has_all_phrases = forall(
        "phrases", lambda phrase: passage.contains(_pad_with_spaces(phrase))
    )
    start = (col("place") - col("offset")).alias("start")
    phrase_start = (context_radius + 1 - col("own_offset")).cast("int")
    in_phrase = F.slice("context", phrase_start, size("own_phrase")) == col(
        "own_phrase"
    )
    phrase_weight = when(in_phrase, col("key_share")).otherwise(0).alias("key_share")
    finding = struct(
        greatest("start", lit(0)).alias("start"), "label", "is_name", "score"
    )
    return (
        votes.filter(has_all_phrases)
        .select(
            *DOCUMENT_KEYS,
            "template",
            "label",
            "is_name",
            start,
            "offset",
            "share",
            phrase_weight,
        )
        .distinct()
        .groupBy(*DOCUMENT_KEYS, "template", "label", "is_name", "start")
        .agg(
            F.round(F.sum("share"), 6).alias("score"),
            F.round(F.sum("key_share"), 6).alias("key_score"),
        )
        .filter(greatest("score", "key_score") >= min_score)
        .groupBy(*DOCUMENT_KEYS)
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))

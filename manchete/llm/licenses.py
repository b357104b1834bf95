"""Detect each file's license from its own header, falling back to the nearest license file up the directory tree.

A header can appear anywhere in a text, and each sentence is treated as starting a new line. A candidate header is a
line, a paragraph or a run of paragraphs in which at least half the words of every line are in the template vocabulary.
Headers and whole license files are converted to sparse TF-IDF vectors of word unigrams and bigrams, then matched to the
templates by cosine similarity. Only the match results are shuffled, never the texts.

Reporting the wrong license is worse than reporting none, so a template that includes a version only matches passages
that include it too. Because long licenses mention other licenses, a passage can identify a license file only if it is
the title or covers most of the text.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.llm.arrays import (
    HashArray,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    window_hashes,
)
from manchete.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from manchete.llm.tasks import Columns, broadcast_model, sanitized_text, with_measures
from manchete.llm.texts import to_byte_buffer, from_bytes, split_normalized_words
from manchete.operators.relational import skew_join
from manchete.sources.scratch import stage

# Reported when a license file or a header declaration matches no template.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+([.]\d+)*)?([.](txt|md|rst|lesser|lib))?$"
_SCORES_PER_BATCH = 1 << 20
# Maximum number of words before a title, which leaves room for a few copyright lines.
_WORDS_BEFORE_TITLE = 40
_SPDX_LINE_PATTERN = r"SPDX-License-Identifier:[ \t(]*(?P<declared>[^\r\n]*)"
_DECLARATION_PATTERN = (
    r"(?i)\b(licen[cs]ed|released|distributed) under [^\n]{0,80}?licen[cs]e"
)


def _split_lines(texts: pa.Array) -> pa.Array:
    """Split each text into lines, also splitting after each sentence and before each SPDX `OR` operator."""
    data, offsets = to_byte_buffer(texts)
    delimited = data.tobytes().replace(b". ", b".\n").replace(b" OR ", b"\nOR ")
    return pc.split_pattern(
        from_bytes(delimited, offsets).view(pa.large_string()), "\n"
    )


def _version_term(license_id: str) -> int:
    """Return the term hash of a license's version, such as the unigram "3" or the bigram "2 1", or 0 if it has none."""
    version = re.search(r"-(\d+(?:\.[1-9])?)(?:\.0)?$", license_id)
    if not version:
        return 0
    words = split_normalized_words(pa.array([version.group(1)]))
    hashes = words.distinct_hashes()[words.ids]
    return int((window_hashes(hashes, 2) if len(hashes) > 1 else hashes)[0])


def _extract_declarations(texts: pa.Array) -> Columns:
    """Return each text's first SPDX expression (`declared`) and whether it declares a license in prose (`declares`)."""
    [declared] = pc.extract_regex(texts, _SPDX_LINE_PATTERN).flatten()
    return {
        "declared": declared,
        "declares": pc.match_substring_regex(texts, _DECLARATION_PATTERN),
    }


def _resolve_own_license() -> Column:
    """Return the matched license, or `UNRECOGNIZED` if the file clearly declares something else."""
    matched = F.col("own_license")
    declared = F.lower("declared")
    is_spdx_mismatch = ~F.coalesce(
        declared.startswith(F.lower(matched)), F.lit(False)
    ) | declared.rlike(r"\sand\s")
    declares_unknown = F.col("declares") & (
        F.coalesce(matched, F.lit(RIGHTS_RESERVED)) == RIGHTS_RESERVED
    )
    is_unrecognized = (
        declared.isNotNull() & is_spdx_mismatch
        | declares_unknown
        | F.col("is_license_file") & matched.isNull()
    )
    return F.when(is_unrecognized, UNRECOGNIZED).otherwise(matched)


def _compute_term_frequencies(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, term hash and sublinear TF of each distinct unigram and bigram in each word range."""
    num_words = stops - starts
    num_bigrams = np.maximum(stops - starts - 1, 0)
    passage_ids = np.append(
        parent_indices(lengths_to_offsets(num_words)),
        parent_indices(lengths_to_offsets(num_bigrams)),
    )
    terms = np.append(
        hashes[concat_ranges(starts, num_words)],
        window_hashes(hashes, 2)[concat_ranges(starts, num_bigrams)],
    )
    order = np.lexsort((terms, passage_ids))
    passage_ids = passage_ids[order]
    terms = terms[order]
    run_starts = np.flatnonzero(run_start_mask(passage_ids) | run_start_mask(terms))
    return (
        passage_ids[run_starts],
        terms[run_starts],
        1 + np.log(np.diff(run_starts, append=len(terms))),
    )


class TemplateMatcher:
    """An inverted index of L2-normalized TF-IDF template vectors. Document frequency counts licenses, not templates."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float):
        license_ids, template_texts = zip(*sorted(templates))
        self._names = pa.array(license_ids)
        self._min_cosine = min_cosine
        self._grants_nothing = np.array(license_ids) == RIGHTS_RESERVED
        words = split_normalized_words(pa.array(template_texts))
        templates, terms, term_freqs = _compute_term_frequencies(
            words.distinct_hashes()[words.ids], words.offsets[:-1], words.offsets[1:]
        )
        is_version = (
            terms == np.fromiter(map(_version_term, license_ids), np.uint64)[templates]
        )
        self._states_version = np.bincount(templates, is_version) > 0
        vocabulary, terms = np.unique(terms, return_inverse=True)
        licenses, template_to_license = np.unique(license_ids, return_inverse=True)
        doc_freqs = np.bincount(
            np.unique(terms * len(licenses) + template_to_license[templates])
            // len(licenses)
        )
        # The ID one past the end of the vocabulary represents all out-of-vocabulary terms.
        self._numbers = HashArray(vocabulary, np.arange(len(vocabulary)))
        self._unknown = len(vocabulary)
        self._idf = 1 + np.log((1 + len(licenses)) / (1 + np.append(doc_freqs, 0)))
        weights = term_freqs * self._idf[terms]
        weights /= np.sqrt(np.bincount(templates, weights**2))[templates]
        order = np.argsort(terms, kind="stable")
        self._offsets = lengths_to_offsets(np.bincount(terms, minlength=len(self._idf)))
        self._templates = templates[order]
        self._weights = weights[order]
        self._is_version = is_version[order]

    def _best_templates(
        self, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return one row per passage: the best-matching template's index, dot product and cosine similarity."""
        passage_ids, terms, term_freqs = _compute_term_frequencies(
            hashes, starts, stops
        )
        terms = self._numbers.get(terms, self._unknown)
        weights = term_freqs * self._idf[terms]
        posting_counts = np.diff(self._offsets)[terms]
        scores = np.zeros((len(starts), len(self._names)))
        lacks_version = np.tile(self._states_version, len(starts))
        for batch in slice_by_size(posting_counts, _SCORES_PER_BATCH):
            posting_indices = concat_ranges(
                self._offsets[terms[batch]], posting_counts[batch]
            )
            flat_indices = (
                np.repeat(passage_ids[batch], posting_counts[batch]) * len(self._names)
                + self._templates[posting_indices]
            )
            contributions = (
                np.repeat(weights[batch], posting_counts[batch])
                * self._weights[posting_indices]
            )
            scores += np.bincount(flat_indices, contributions, scores.size).reshape(
                scores.shape
            )
            lacks_version[flat_indices[self._is_version[posting_indices]]] = False
        scores[lacks_version.reshape(scores.shape)] = 0.0
        best_templates = scores.round(9).argmax(axis=1)
        best_scores = scores[np.arange(len(best_templates)), best_templates]
        return np.column_stack(
            [
                best_templates,
                best_scores,
                best_scores / np.sqrt(np.bincount(passage_ids, weights**2)),
            ]
        ).round(9)

    def match(self, texts: pa.Array, is_license_file: pa.Array) -> Columns:
        """Return each text's best-matching license (`own_license`) and its `cosine` similarity.

        A license takes precedence over an "All rights reserved" notice. Matches are then ranked by highest dot product,
        license name, and longest passage.
        """
        lines = _split_lines(texts)
        words = split_normalized_words(lines.flatten())
        line_offsets = lines.offsets.to_numpy()
        distinct_hashes = words.distinct_hashes()
        lengths = np.diff(words.offsets)
        text_offsets = words.offsets[line_offsets]
        is_mostly_oov = (
            2 * words.total(self._numbers.get(distinct_hashes, -1) >= 0) < lengths
        )
        is_blank = lengths == 0
        is_first = run_start_mask(parent_indices(line_offsets))
        candidate_lines = np.flatnonzero(~is_mostly_oov & ~is_blank)

        text_spans = np.column_stack([text_offsets[:-1], text_offsets[1:]])
        is_license_file = is_license_file.to_numpy(zero_copy_only=False)
        passages = [text_spans[is_license_file & (np.diff(text_offsets) > 0)]]
        for is_boundary in (
            np.ones_like(is_first),
            is_first | is_mostly_oov | is_blank,
            is_first | is_mostly_oov,
        ):
            is_start = run_start_mask(np.cumsum(is_boundary)[candidate_lines])
            passages.append(
                words.offsets[
                    np.column_stack(
                        [
                            candidate_lines[is_start],
                            candidate_lines[np.roll(is_start, -1)] + 1,
                        ]
                    )
                ]
            )
        starts, stops = np.unique(np.concatenate(passages), axis=0).T

        hashes = distinct_hashes[words.ids]
        matches = np.zeros((len(starts), 3))
        for batch in slice_by_size(
            np.full(len(starts), len(self._names)), _SCORES_PER_BATCH
        ):
            matches[batch] = self._best_templates(hashes, starts[batch], stops[batch])
        text_ids = np.searchsorted(text_offsets, starts, "right") - 1
        best_templates = matches[:, 0].astype(int)
        order = np.lexsort(
            (
                starts - stops,
                best_templates,
                -matches[:, 1],
                self._grants_nothing[best_templates],
                text_ids,
            )
        )
        is_title = starts - text_offsets[text_ids] <= _WORDS_BEFORE_TITLE
        is_eligible = (
            ~is_license_file[text_ids]
            | is_title
            | (2 * (stops - starts) >= np.diff(text_offsets)[text_ids])
        )
        order = order[is_eligible[order] & (matches[order, 2] >= self._min_cosine)]
        best_passages = order[run_start_mask(text_ids[order])]
        best_matches = np.full((len(texts), 3), -1.0)
        best_matches[text_ids[best_passages]] = matches[best_passages]
        template_ids, _, cosine = (
            pa.array(column, mask=column < 0) for column in best_matches.T
        )
        return {
            "own_license": self._names.take(template_ids.cast(pa.int64())),
            "cosine": cosine,
        }


def _path_prefix(segments: Column, depth: Column) -> Column:
    return F.array_join(F.slice(segments, 1, depth), "/")


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest license file's match as `inherited` for each `directory` with one in it or in an ancestor."""
    license_match = F.struct("own_license", "cosine", "path")
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0.0)), "path", "own_license")
    licenses_by_dir = files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    segments = F.array_remove(F.split("directory", "/"), "")
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .withColumn("ancestor", _path_prefix(segments, F.col("depth")))
    )
    candidates = skew_join(
        ancestors,
        licenses_by_dir.agg(F.min_by(license_match, sort_key).alias("finding")),
        "ancestor",
    )
    return candidates.groupBy("directory").agg(
        F.max_by("finding", "depth").alias("inherited")
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Detect the license of each file, given rows with `path` and `text`.

    Returns the `keep` columns plus `path`, `license`, `origin`, `cosine` and `stated_in`. `origin` is `header`,
    `license_file` or `inherited`, and `stated_in` is the path of the file that matched. The last four columns are null
    when no license applies. Duplicate rows are preserved.

    A license file that matches no template, including a null or empty one, is `NOASSERTION` and overrides license files
    in ancestor directories. If a directory has several, the best match is inherited, with ties broken by path. Paths
    are split on slashes, ignoring empty segments. A row without a path can only get a license from its header.

    For an SPDX `OR` expression, the first license is reported. A header that declares several licenses at once, or a
    license with no template, is also `NOASSERTION` and inherits nothing.
    """
    matcher = broadcast_model(
        files.sparkSession, TemplateMatcher(templates, min_cosine)
    )
    segments = F.array_remove(F.split("path", "/"), "")
    df = files.select(
        F.struct(*keep).alias("given"),
        "path",
        "text",
        F.when(
            F.size(segments) > 0, _path_prefix(segments, F.size(segments) - 1)
        ).alias("directory"),
        F.coalesce(
            F.try_element_at(segments, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
    )

    def detect_licenses(texts: pa.Array, is_license_file: pa.Array) -> Columns:
        return {
            **matcher.value.match(texts, is_license_file),
            **_extract_declarations(texts),
        }

    schema = "own_license string, cosine double, declared string, declares boolean"
    df = with_measures(
        df, detect_licenses, schema, inputs=[sanitized_text(), "is_license_file"]
    )
    df = df.withColumn("own_license", _resolve_own_license()).drop(
        "text", "declared", "declares"
    )
    df = stage(
        df.withColumn(
            "cosine", F.when(F.col("own_license") != UNRECOGNIZED, F.col("cosine"))
        ),
        "licenses",
    )

    has_own_license = F.col("own_license").isNotNull()
    license_match = F.when(
        has_own_license, F.struct("own_license", "cosine", "path")
    ).otherwise(F.col("inherited"))
    origin = F.when(F.col("is_license_file"), "license_file").when(
        has_own_license, "header"
    )
    return skew_join(df, _find_nearest_license_files(df), "directory", "left").select(
        "given.*",
        "path",
        license_match["own_license"].alias("license"),
        origin.when(F.col("inherited").isNotNull(), "inherited").alias("origin"),
        license_match["cosine"].alias("cosine"),
        license_match["path"].alias("stated_in"),
    )

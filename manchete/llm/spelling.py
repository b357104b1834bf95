"""Group spelling variants in a corpus: a rare word at edit distance 1 from a much more frequent word is its variant."""

import math
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.llm.documents import (
    DOC_KEY,
    hidden_name,
    select_key_and_text,
    left_join_by_key,
)
from manchete.llm.gram_index import find_one_edit_pairs
from manchete.llm.tasks import Columns, sanitized_text, with_measures
from manchete.operators.relational import broadcast_if_small, count_by, skew_join
from manchete.sources.scratch import RollingStage, stage

LATIN_LETTERS = "A-Za-zÀ-ÿ"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _words(
    docs: DataFrame, min_length: int, letters: str, *keep_cols: str
) -> DataFrame:
    tokens = F.regexp_extract_all(
        sanitized_text(), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    word = F.col("word")
    # `lower` alone would change accented capitals too, and `translate` alone is several times slower.
    lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.octet_length(word) == F.length(word), F.lower(word)
    ).otherwise(lowercased)
    return docs.select(*keep_cols, F.explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `letters`, with A-Z lowercased.

    Null texts produce no words. Duplicate rows produce duplicate occurrences.
    """
    return _words(docs, min_length, letters, "doc_id")


def _with_roots(forms: DataFrame, max_depth: int) -> DataFrame:
    """Add the `root_id` that ends each `id` -> `form_id` chain. Pointer jumping doubles the distance per iteration."""
    forms = forms.withColumn("root_id", F.col("form_id"))
    checkpoint = RollingStage("roots")
    for _ in range(math.ceil(math.log2(max(max_depth, 1)))):
        ancestors = forms.select(
            F.col("id").alias("root_id"), F.col("root_id").alias("further")
        )
        updated = skew_join(forms, ancestors, "root_id", "left").withColumn(
            "root_id", F.coalesce("further", "root_id")
        )
        forms = checkpoint.advance(updated.drop("further"))
    return forms


def find_spelling_variants(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, ratio: float = 5
) -> DataFrame:
    """Return one row per distinct `word` of at least `min_length` code points that occurs `n` >= `min_count` times.

    `n_near` counts the words that differ from it by one inserted, deleted or replaced code point. `form` is the most
    frequent of those, with ties broken by code-point order, provided its count `form_n` >= `ratio` * `n`; otherwise
    both are null. `root` is the last word in the chain of forms, or the word itself if it has no form.

    Every row of `occurrences` is counted, including duplicates. Null and empty words and all other columns are ignored.
    There is no maximum word length. Empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            f"A form must be commoner than its variants, so the ratio must be above 1, not {ratio}"
        )
    eligible = occurrences.filter(F.length("word") >= max(min_length, 1))
    word_counts = count_by(
        eligible, [F.make_valid_utf8("word").alias("word")], "n"
    ).filter(F.col("n") >= min_count)
    # Ids are assigned in order of preference, so a word's best neighbour is the one with the smallest id.
    sorted_words = stage(word_counts, "word-counts").orderBy(F.desc("n"), "word")
    words = stage(
        sorted_words.withColumn("id", F.monotonically_increasing_id()), "words"
    )

    symmetric_pairs = F.array(
        F.struct("id", "other"),
        F.struct(F.col("other").alias("id"), F.col("id").alias("other")),
    )
    neighbours = (
        find_one_edit_pairs(words).select(F.inline(symmetric_pairs)).groupBy("id")
    )
    neighbours = stage(
        neighbours.agg(F.count("*").alias("n_near"), F.min("other").alias("form_id")),
        "near-words",
    )

    forms = skew_join(
        neighbours.join(words.select("id", "n"), "id"),
        words.toDF("form", "form_n", "form_id"),
        "form_id",
    )
    forms = stage(
        forms.filter(F.col("form_n") >= ratio * F.col("n")).select(
            "id", "form_id", "form", "form_n"
        ),
        "forms",
    )
    # Counts grow by a factor of at least `ratio` at each hop, which bounds the chain depth.
    max_count_ratio = words.agg(F.max("n") / F.min("n")).first()[0] or 1
    forms = _with_roots(forms, math.ceil(math.log(max_count_ratio, ratio)))
    forms = skew_join(
        forms,
        words.select(F.col("id").alias("root_id"), F.col("word").alias("root")),
        "root_id",
    )
    variants = (
        words.join(neighbours.select("id", "n_near"), "id", "left")
        .join(forms, "id", "left")
        .fillna(0, ["n_near"])
    )
    return variants.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _normalize_spelling(
    text: str, roots: dict[str, str], word_pattern: re.Pattern
) -> str:
    def replace_with_root(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.translate(_ASCII_LOWERCASE_TABLE))) is None:
            return word
        return (
            root.upper()
            if word.isupper()
            else root.capitalize() if word[0].isupper() else root
        )

    return word_pattern.sub(replace_with_root, text)


def with_root_spellings(
    docs: DataFrame, variants: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each word in `text` that `find_spelling_variants` lists with its `root`.

    Uppercase and capitalized words keep their case. A word with several roots gets the smallest, and one with a null
    root is unchanged. Texts without variants, including null or empty ones, are unchanged, and all rows and other
    columns are preserved. Each document is joined with only its own variants, so `variants` can be of any size.
    """
    replacements = (
        variants.filter(F.col("root") != F.col("word"))
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    matches = skew_join(
        _words(select_key_and_text(docs), 1, letters, *DOC_KEY),
        broadcast_if_small(stage(replacements, "respellings")),
        "word",
    )
    roots_col = hidden_name("roots")
    normalized_col = hidden_name("respelled")
    word_pattern = re.compile(f"[{letters}]+")
    roots_by_doc = matches.groupBy(*DOC_KEY).agg(
        F.map_from_entries(F.collect_set(F.struct("word", "root"))).alias(roots_col)
    )

    def normalize_texts(texts: pa.Array, roots: pa.Array) -> Columns:
        rows = zip(texts.to_pylist(), roots.to_pylist())
        return {
            normalized_col: [
                text and _normalize_spelling(text, dict(pairs), word_pattern)
                for text, pairs in rows
            ]
        }

    inputs = [F.when(F.isnotnull(roots_col), sanitized_text()).alias("text"), roots_col]
    normalized = with_measures(
        left_join_by_key(docs, roots_by_doc),
        normalize_texts,
        f"{normalized_col} string",
        inputs=inputs,
    )
    return normalized.withColumn("text", F.coalesce(normalized_col, "text")).drop(
        roots_col, normalized_col
    )

"""Rule-based licence detection using only built-in DataFrame functions, with no shuffle.

See German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files" (ASE 2010). Each text is split into sentences, which are normalised and labelled by the patterns they match.
Rules then match ordered sequences of those labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playframe.functions.sql import let, literal
from playframe.llm.corpus import unique_column_name, with_struct_fields
from playframe.llm.license_rules import (
    CATEGORIES,
    CUE_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Notices are often line-wrapped in comments, so a single newline does not end a sentence; a line without words does.
_SENTENCE_END = r"(?<!\b[vV])[.!?]\s|\n[^\p{L}\p{N}\n]*+\n"

# The second alternative splits the version from names such as GPLv3.
_WORD_BREAK = r"[^\p{L}\p{N}]+|(?<=pl)(?=v?\d)"

# Placeholder label for a sentence that matches no pattern.
_OTHER = "_"


def scan_licenses(docs: DataFrame, max_gap: int = 2) -> DataFrame:
    """Add ``licenses``, the sorted licences detected in the full ``text``, using SPDX ids where available.

    ``license_category`` is the most restrictive of their ``CATEGORIES``, or ``none``. "All rights reserved" sets it
    only if no other licence is found, since most open licences begin with that phrase. ``license_sentences`` lists
    the matched sentence labels in order. A rule allows up to ``max_gap`` unmatched sentences between consecutive
    labels. If several rules match the same sentences, the first in ``RULES`` takes precedence.

    Null or empty texts have no licences. All rows, including duplicates, and all input columns are preserved,
    except that existing columns with the output names are overwritten.
    """
    labels_col = unique_column_name(docs, "_sentence_names")
    labelled = docs.withColumn(labels_col, F.expr(_sentence_names()))
    return with_struct_fields(labelled, _classify_licenses(labels_col, max_gap)).drop(
        labels_col
    )


def _sentence_names() -> str:
    """Build a SQL expression that labels all sentences in order, with one label per matching pattern."""
    normalized = f"regexp_replace(replace(lower(sentence), 'licenc', 'licens'), {literal(_WORD_BREAK)}, ' ')"
    patterns = {
        label: literal(rf"\b(?:{pattern})\b")
        for label, pattern in SENTENCE_PATTERNS.items()
    }
    match_positions = ", ".join(
        f"struct(regexp_instr(words, {pattern}) AS place, {literal(label)} AS name)"
        for label, pattern in patterns.items()
    )
    matched_labels = (
        f"sort_array(filter(array({match_positions}), phrase -> phrase.place > 0)).name"
    )
    combined_pattern = literal(rf"(?:^| )(?:{'|'.join(SENTENCE_PATTERNS.values())})\b")
    labels = let(
        "words",
        normalized,
        f"if(words RLIKE {combined_pattern}, {matched_labels}, array('{_OTHER}'))",
    )
    sentences = rf"filter(split(text, {literal(_SENTENCE_END)}), sentence -> sentence RLIKE '\\p{{L}}')"
    return f"if(text RLIKE {literal(f'(?i){CUE_PATTERN}')}, flatten(transform({sentences}, sentence -> {labels})), array())"


def _classify_licenses(labels_col: str, max_gap: int) -> Column:
    rules = ", ".join(
        f"struct({literal(rule.license)} AS license, {CATEGORIES.index(rule.category)} AS category, "
        f"{literal(_build_sequence_pattern(rule, max_gap))} AS pattern)"
        for rule in RULES
    )
    combined_pattern = literal(
        "|".join(_build_sequence_pattern(rule, max_gap) for rule in RULES)
    )
    sequence = f"replace(concat(' ', array_join({labels_col}, ' '), ' '), ' denial grant', ' denial')"
    matched_rules = f"""transform(array_distinct(regexp_extract_all({sequence}, {combined_pattern}, 0)),
        run -> filter(array({rules}), rule -> concat(run, ' ') RLIKE concat('^', rule.pattern))[0])"""
    categories = f"array({', '.join(map(literal, CATEGORIES))})"
    proprietary_index = CATEGORIES.index("proprietary")
    strictest = f"coalesce(array_max(array_remove(stated.category, {proprietary_index})), array_max(stated.category))"
    result_struct = f"""struct(
        sort_array(array_distinct(stated.license)) AS licenses,
        coalesce(get({categories}, {strictest}), 'none') AS license_category,
        array_remove({labels_col}, '{_OTHER}') AS license_sentences)"""
    return F.expr(let("stated", matched_rules, result_struct))


def _build_sequence_pattern(rule: LicenseRule, max_gap: int) -> str:
    """Convert a rule to a regex over space-prefixed sentence labels."""
    gap = f"(?: {_OTHER}){{0,{max_gap}}}"
    return gap.join(f" (?:{label})(?= )" for label in rule.sentences.split())

"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Both sides are converted to templates that replace those words with typed placeholders. Sliding windows (n-grams) of
the templates are hashed and joined. In matching windows, the placeholder values must map consistently, as they do
when a question is restated with different values. A window with few non-placeholder words would cause false
positives, so it is hashed and joined on its literal words instead. Only built-in DataFrame functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.functions.sql import literal, is_in, quoted
from playframe.llm.corpus import TEXT_KEY, unique_column_name, join_on_text_key
from playframe.operators.columns import named, with_columns
from playframe.operators.joins import force_shuffle_join
from playframe.sources.scratch import materialize

# Lowercase English number words and units of measure. Symbols such as $ and % are dropped along with punctuation.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()
_COUNTED_UNITS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre gram
    kilogram ounce pound ton liter litre milliliter cup pint quart gallon second minute hour day week month year cent
    dollar euro degree""".split()
UNIT_WORDS = [
    *_COUNTED_UNITS,
    *(f"{unit}s" for unit in _COUNTED_UNITS),
    *"inch inches foot feet percent mm cm km ft mg kg oz lb lbs ml mph kph".split(),
]

_WORD = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"

# The benchmark index stores hashes rather than text, so this many rows take at most about 100 MB.
_MAX_BROADCAST_WINDOWS = 400_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_share: float = 0.7,
    output: str = "leaks",
) -> DataFrame:
    """Add an array of the ``benchmark`` items (``item_id``, ``text``) found anywhere in each ``text``, sorted by id.

    An item matches if verbatim or consistently substituted windows cover at least ``min_words`` of its words or at
    least the fraction ``min_share`` of them. Each entry has ``item_id``, ``matched_words``, ``item_words`` and
    ``changed_slots``, which is 0 for a verbatim copy. Punctuation and whitespace are ignored, and all-uppercase or
    all-lowercase copies are also detected.

    An item shorter than ``window`` must match in full. Windows with fewer than ``window // 2`` non-placeholder words
    only match verbatim, so a verbatim copy is always fully covered, even if the item is short or mostly placeholders.
    Items without words, including null and empty ones, never match. Duplicate items count once, and a null
    ``item_id`` is reported as null. A null or empty text has no matches. All input rows and columns are preserved,
    including duplicate rows, except that an existing ``output`` column is replaced.
    """
    index = materialize(
        _build_benchmark_windows(benchmark, window), "benchmark-windows"
    )
    window_counts = {
        row[:2]: row[2]
        for row in index.groupBy("width", "is_literal").count().collect()
    }
    index = (
        F.broadcast(index)
        if sum(window_counts.values()) <= _MAX_BROADCAST_WINDOWS
        else force_shuffle_join(index)
    )

    texts = docs.selectExpr(f"{TEXT_KEY} AS text_key", "text")
    windows = _build_windows(
        _with_template(texts), sorted(window_counts) or [(window, False)], window
    )
    windows = windows.selectExpr(
        "text_key", "hash", "position AS doc_position", "fillers AS doc_fillers"
    )
    coverage = _compute_coverage(windows.join(index, "hash"))
    leaks = coverage.filter(
        f"matched_words >= least({min_words}, {min_share} * item_words)"
    )
    matches = leaks.groupBy("text_key").agg(
        F.expr(
            "sort_array(collect_list(struct(item_id, matched_words, item_words, changed_slots)))"
        )
    )
    return with_columns(
        join_on_text_key(docs, matches, output),
        **{output: f"coalesce({quoted(output)}, array())"},
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    tmp_col = unique_column_name(docs, "_leaks")
    return (
        find_contamination(docs, benchmark, output=tmp_col, **options)
        .filter(f"size({tmp_col}) = 0")
        .drop(tmp_col)
    )


def _with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase ``words`` and their ``template``. Mixed-case words are treated as names."""
    placeholder = f"""CASE
        WHEN folded < ':' OR {is_in("folded", NUMBER_WORDS)} THEN '<number>'
        WHEN {is_in("folded", UNIT_WORDS)} THEN '<unit>'
        WHEN word <> folded AND word <> upper(word) THEN '<name>'
        ELSE folded END"""
    df = with_columns(
        df, written=f"regexp_extract_all(coalesce(text, ''), {literal(_WORD)}, 0)"
    )
    df = with_columns(df, words="transform(written, word -> lower(word))")
    df = with_columns(
        df, template=f"zip_with(written, words, (word, folded) -> {placeholder})"
    )
    return df.drop("text", "written")


def _build_windows(
    templates: DataFrame, specs: list[tuple[int | str, bool]], max_width: int
) -> DataFrame:
    """Explode templates into one row per sliding window for each (``width``, ``is_literal``) spec.

    Each row has the window's ``position`` and its word hashes as ``fillers``. Its ``hash`` is computed from the words
    for a literal window and from the template otherwise.
    """
    offsets = range(max_width)
    tokens = ", ".join(
        f"if({offset} < width, tokens[position + {offset}], NULL)" for offset in offsets
    )
    word_hashes = ", ".join(
        f"if({offset} < width, hash(words[position + {offset}]), 0)"
        for offset in offsets
    )
    structs = ", ".join(
        f"struct({width} AS width, {is_literal} AS is_literal)"
        for width, is_literal in specs
    )
    expanded = templates.selectExpr("*", f"inline(array({structs}))")
    expanded = with_columns(expanded, tokens="if(is_literal, words, template)")
    starts = "if(size(tokens) >= width, sequence(0, size(tokens) - width), array())"
    return with_columns(
        expanded.selectExpr("*", f"explode({starts}) AS position"),
        hash=f"xxhash64(is_literal, {tokens})",
        fillers=f"array({word_hashes})",
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build all windows of each item, in original case and lowercase, with placeholder offsets in ``slots``.

    A window with too few non-placeholder words is literal. It has no slots because it must match verbatim.
    """
    items = benchmark.selectExpr(
        "item_id", "explode(array(text, lower(text))) AS text"
    ).distinct()
    width = f"least(size(template), {window})"
    windows = _build_windows(
        _with_template(items), [(width, False), (width, True)], window
    ).filter("width > 0")
    slots = """filter(
        transform(slice(template, position + 1, width), (token, place) -> struct(place, token)),
        slot -> startswith(slot.token, '<'))"""
    return (
        with_columns(
            windows,
            slots=f"transform({slots}, slot -> struct(slot.place, slot.token = '<name>' AS is_name))",
        )
        .filter(f"is_literal = (width - size(slots) < {window // 2})")
        .select(
            *("hash", "item_id", "width", "is_literal", "position", "fillers"),
            *named(item_words="size(template)", slots="if(is_literal, array(), slots)"),
        )
    )


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Count the words of each item that a text covers with verbatim windows or consistent passages.

    A passage groups the windows with the same offset between document and item positions. It is consistent if each
    value in the item maps to a single value in the document and distinct names remain distinct.
    """
    passages = matches.groupBy(
        "text_key", "item_id", "item_words", F.expr("doc_position - position")
    ).agg(
        *named(
            windows="collect_set(struct(position, width, fillers = doc_fillers AS is_verbatim))",
            pairs="""array_distinct(flatten(collect_set(transform(slots,
                slot -> struct(slot.is_name, fillers[slot.place] AS old, doc_fillers[slot.place] AS new)))))""",
        )
    )
    names = "filter(pairs, pair -> pair.is_name)"
    consistent = f"size(array_distinct(pairs.old)) = size(pairs) AND size(array_distinct({names}.new)) = size({names})"
    validated = with_columns(
        with_columns(passages, consistent=consistent),
        windows="filter(windows, hit -> consistent OR hit.is_verbatim)",
        changed_slots="if(consistent, size(filter(pairs, pair -> pair.old <> pair.new)), 0)",
    )
    covered = "array_distinct(flatten(transform(windows, hit -> sequence(hit.position, hit.position + hit.width - 1))))"
    return validated.groupBy("text_key", "item_id", "item_words").agg(
        *named(matched_words=f"size(array_distinct(flatten(collect_set({covered}))))"),
        *named(changed_slots="max(changed_slots)"),
    )

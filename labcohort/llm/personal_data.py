"""Detect and redact personal data with bootstrapped extraction, using only DataFrame functions.

Addresses and numbers that pass strict format validation are *seeds*. The words around each
candidate identifier form context *patterns*, which make a bipartite graph with the distinct values.
A pattern is accepted if most of its values are known to be of one kind, and that kind is then
propagated to its other values, which in turn support further patterns. For example, the context of
"call me on +1 202 555 0143" is evidence that "call me on 555-0199" also contains a phone number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from labcohort.llm.batches import text_or_empty
from labcohort.operators.joins import null_safe_join
from labcohort.operators.sizing import broadcast_if_small
from labcohort.storage.scratch import stage

# Seed regexes. The possessive quantifiers and lookbehinds do not change what matches; they keep
# matching linear and avoid stack overflows on long runs of letters or digits.
SEED_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEED_KINDS = tuple(SEED_FORMATS)

# Candidate identifier: a token containing a digit or @, plus any area code and digit groups.
_CANDIDATE_PATTERN = (
    r"(?<![\w.%+@/-])(?:\([0-9]{1,5}\)\x20?)?[A-Za-z_.%+/-]*+[0-9@][\w.%+@/-]*+"
    r"(?:(?<=[0-9])\x20[0-9]{2,4}+(?:-[0-9]++)*+(?!\w))*+"
)
_MIN_CANDIDATE_LENGTH = 6
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 48
# Pattern precision uses the lower bound of its 95% confidence interval to penalize low support.
_Z_SCORE = 1.96
# Maximum confidence of a discovered value relative to a seed; limits chains of inferred matches.
_CONFIDENCE_DECAY = 0.9

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SPAN_FIELDS = ("start", "kind_order", "kind", "end", "base", "confidence")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    iterations: int = 3,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of personal data in each row's full ``text``.

    A span has ``kind``, ``start``, ``end``, ``base`` and ``confidence``. Offsets are zero-based
    code points, end-exclusive. Base spans are the leftmost matches of ``SEED_FORMATS`` that pass
    validation, and do not overlap within a kind. Other spans are discovered in up to ``iterations``
    passes by patterns of at least ``min_confidence``, and never overlap a base span. ``seeds`` can
    supply additional known identifiers, of any kind, in ``kind`` and ``value`` columns.

    Spans are sorted by start, then by ``SEED_KINDS`` order. Null or empty text has no spans. Each
    input row produces one output row, including rows with null ids; empty input gives empty output.
    Duplicate rows and texts add no evidence. Other columns are ignored.
    """
    spans_df = _collect_spans_by_document(docs, seeds, iterations, min_confidence)
    output_fields = ("kind", "start", "end", "base", "confidence")
    output_spans = transform(
        "spans", lambda span: struct(*(span[key].alias(key) for key in output_fields))
    )
    return _join_spans(docs.select("doc_id", "text"), spans_df).select(
        "doc_id", output_spans.alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    iterations: int = 3,
    min_confidence: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span found by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, using the first span's kind. All rows and other
    columns are preserved, and text without spans, including null text, is unchanged. If
    ``length_column`` exists, it is updated with the new length of each redacted text.
    """
    spans_df = _collect_spans_by_document(docs, seeds, iterations, min_confidence)
    joined_df = _join_spans(docs, spans_df).withColumn(
        "text", text_or_empty("row.text")
    )

    def redact_segment(span: Column) -> Column:
        prefix = substring("text", span["covered"] + 1, span["start"] - span["covered"])
        segment = concat(prefix, lit("["), upper(span["kind"]), lit("]"))
        return when(span["start"] >= span["covered"], segment)

    suffix = substr("text", array_max("spans.end") + 1)
    redacted_text = concat(array_join(transform("spans", redact_segment), ""), suffix)
    redacted_row = col("row").withField("text", col("redacted"))
    if length_column in docs.columns:
        redacted_row = redacted_row.withField(length_column, length("redacted"))
    output_row = when(col("redacted").isNull(), col("row")).otherwise(redacted_row)
    redacted_df = joined_df.select(
        "row", when(size("spans") > 0, redacted_text).alias("redacted")
    )
    return redacted_df.select(output_row.alias("row")).select("row.*")


def _join_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left-join spans to documents, nesting input columns in ``row`` to avoid name collisions."""
    keyed_df = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    joined_df = null_safe_join(
        keyed_df, broadcast_if_small(spans_df), _DOCUMENT_KEYS, "left"
    )
    return joined_df.withColumn("spans", coalesce("spans", array()))


def _collect_spans_by_document(
    docs: DataFrame, seeds: DataFrame | None, iterations: int, min_confidence: float
) -> DataFrame:
    """Return sorted spans per document; ``covered`` is the maximum end of the preceding spans."""
    mentions_df = stage(_extract_mentions(docs))
    base_df = mentions_df.filter("base")
    seed_values_df = base_df.select("value", "kind")
    if seeds is not None:
        seed_values_df = seed_values_df.union(seeds.select("value", "kind").dropna())
    known_df = _bootstrap(mentions_df, seed_values_df, iterations, min_confidence)
    discovered_df = mentions_df.filter(~col("base")).drop("kind")
    discovered_df = discovered_df.join(broadcast_if_small(known_df), "value")

    preceding_window = _document_window("start", "kind_order").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return stage(
        base_df.withColumn("confidence", lit(1.0))
        .unionByName(discovered_df)
        .withColumn("kind_order", array_position(lit(list(SEED_KINDS)), col("kind")))
        .withColumn("covered", coalesce(F.max("end").over(preceding_window), lit(0)))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(sort_array(collect_list(struct(*_SPAN_FIELDS, "covered"))).alias("spans"))
    )


def _document_window(*order_cols: str | Column):
    return Window.partitionBy(*_DOCUMENT_KEYS).orderBy(*order_cols)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid base matches and candidates not overlapping them, with offsets and patterns."""
    running_window = Window.partitionBy(*_DOCUMENT_KEYS, "kind").orderBy("number")
    match_end = F.sum(col("gap") + length("value")).over(running_window)
    matches_df = (
        _extract_matches(docs)
        .dropDuplicates([*_DOCUMENT_KEYS, "kind", "number"])
        .repartition(*_DOCUMENT_KEYS)
        .withColumn("start", match_end - length("value"))
        .withColumn("base", col("kind").isNotNull())
        .withColumn("value", expr("if(base, value, trim(TRAILING './-' FROM value))"))
        .withColumn("end", col("start") + length("value"))
        .filter(_is_valid(col("kind"), col("value")))
    )
    # Use expanding frames for both windows: Spark recomputes a shrinking frame for every row.
    base_end = F.max(when(col("base"), col("end"))).over(_document_window("start"))
    base_start = F.min(when(col("base"), col("start"))).over(
        _document_window(desc("start"))
    )
    overlaps = coalesce(
        (base_end > col("start")) | (base_start < col("end")), lit(False)
    )
    return (
        matches_df.withColumn("overlaps", overlaps)
        .filter(col("base") | ~col("overlaps"))
        .select(
            *_DOCUMENT_KEYS,
            "kind",
            "base",
            "value",
            "start",
            "end",
            _context_patterns().alias("patterns"),
        )
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return every regex match, with the length of the preceding gap and the surrounding text."""
    texts_df = docs.filter(col("text").rlike("[0-9@]")).select(
        "doc_id", xxhash64("text").alias("text_hash"), text_or_empty().alias("text")
    )
    match_structs = [
        struct(
            lit(kind).cast("string").alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("values"),
            split("text", pattern).alias("gaps"),
        )
        for kind, pattern in [*SEED_FORMATS.items(), (None, _CANDIDATE_PATTERN)]
    ]
    matches_with_context = arrays_zip(
        "values", "gaps", F.slice("gaps", 2, size("gaps")).alias("next")
    )
    return (
        texts_df.select(*_DOCUMENT_KEYS, inline(array(*match_structs)))
        .select(
            *_DOCUMENT_KEYS,
            "kind",
            posexplode(matches_with_context).alias("number", "match"),
        )
        .filter(col("match.values").isNotNull())
        .select(
            *_DOCUMENT_KEYS,
            "kind",
            "number",
            col("match.values").alias("value"),
            length("match.gaps").alias("gap"),
            F.right("match.gaps", lit(_CONTEXT_CHARS)).alias("before"),
            F.left("match.next", lit(_CONTEXT_CHARS)).alias("after"),
        )
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(kind == "email", True)
        .when(
            kind == "ip", value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")
        )
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(length(value) >= _MIN_CANDIDATE_LENGTH)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def _context_patterns() -> Column:
    """Build context patterns with ``_`` as the mention placeholder, skipping any missing a word."""

    def extract_words(col_name: str) -> Column:
        return regexp_extract_all(lower(col_name), lit(r"\p{L}+"), 0)

    left, second_left = (
        try_element_at(extract_words("before"), lit(index)) for index in (-1, -2)
    )
    right, second_right = (
        try_element_at(extract_words("after"), lit(index)) for index in (1, 2)
    )
    placeholder, space = lit(" _ "), lit(" ")
    templates = [
        (left, placeholder),
        (second_left, space, left, placeholder),
        (left, placeholder, right),
        (placeholder, right, space, second_right),
    ]
    return array_compact(array(*(concat(*template) for template in templates)))


def _bootstrap(
    mentions_df: DataFrame,
    seed_values_df: DataFrame,
    iterations: int,
    min_confidence: float,
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the seeds and all discovered values."""
    seeds_df = seed_values_df.groupBy("value").agg(F.min("kind").alias("kind"))
    seeds_df = stage(seeds_df.withColumn("confidence", lit(1.0)))
    edges_df = stage(
        mentions_df.select("value", explode("patterns").alias("pattern")).distinct()
    )
    candidate_edges_df = edges_df.join(
        broadcast_if_small(seeds_df), "value", "left_anti"
    )
    known_df, n_discovered = seeds_df, 0
    for _ in range(iterations):
        patterns_df = stage(
            _score_patterns(edges_df, known_df).filter(
                col("confidence") >= min_confidence
            )
        )
        discovered_df = stage(_score_values(candidate_edges_df, patterns_df))
        known_df = seeds_df.unionByName(discovered_df)
        n_previous = n_discovered
        n_discovered = discovered_df.count()
        if n_discovered == n_previous:
            break
    return known_df


def _score_patterns(edges_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return each pattern's top kind and the Wilson lower bound on its precision for that kind."""
    votes_df = (
        edges_df.join(broadcast_if_small(known_df), "value", "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("weight"), count("*").alias("strings"))
        .groupBy("pattern")
        .agg(
            F.max(struct("weight", "kind")).alias("best"),
            F.sum("strings").alias("strings"),
        )
    )
    successes = col("best.weight")
    trials = col("strings")
    margin = _Z_SCORE * sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    confidence = (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
    return votes_df.select("pattern", "best.kind", confidence.alias("confidence"))


def _score_values(edges_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return each value's most likely kind, scored by a noisy-OR of its pattern confidences."""
    confidence = _CONFIDENCE_DECAY * (1 - F.product(1 - col("confidence")))
    return (
        edges_df.join(broadcast_if_small(patterns_df), "pattern")
        .groupBy("value", "kind")
        .agg(F.round(confidence, 9).alias("confidence"))
        .groupBy("value")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("value", "best.*")
    )

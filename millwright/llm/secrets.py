"""Detect credentials by matching known patterns and testing long tokens for randomness."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr

from millwright.functions.sql import full_match, literal, quote, unique_name
from millwright.llm.frames import let, sanitize_text, with_struct_fields

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"

# A token's encoding is the first of these alphabets that contains all its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
MIN_TOKEN_LENGTH = 20

_TOKEN = f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
# P-values are binned at 2 ** (-grade / 8), so the histogram size is independent of corpus size.
_GRADES_PER_HALVING = 8
_MAX_GRADE = 480


def randomness_test(token: str) -> str:
    """Build SQL for a token's `encoding`, `length_class` and `p_value`.

    The null hypothesis is that the token is random. The tests are chi-squared uniformity (per
    symbol, and per character class: digits, lowercase, other), a runs test on the lower and upper
    halves of the alphabet, and lag-1 serial correlation. Their six tails are combined with a
    Bonferroni correction. Each length class spans a factor of sqrt(2). The result is null for
    tokens that lack a digit or a letter (plain words and numbers) or match no encoding.
    """
    n, k = "double(size(x))", "code.size"
    occurrences = f"{n} - length(replace({token}, c, ''))"
    sum_squares = _array_sum("split(code.alphabet, '')", "c", f"pow({occurrences}, 2)")
    # Most symbols are absent from a short token, so fit the chi-squared by matching three moments.
    scale = f"2 * {n} / (2 * {n} + {k} - 6)"
    dof = f"(({k} - 1) * (1 - 1 / {n}) * pow({scale}, 2))"
    symbol_chi2 = (
        f"greatest(0, {dof} + {scale} * ({k} / {n} * {sum_squares} - {n} - {k} + 1))"
    )
    class_term = (
        f"pow(regexp_count({token}, c.pattern) - {n} * c.share, 2) / ({n} * c.share)"
    )
    pair_indices = "sequence(1, size(x) - 1)"
    runs = _array_sum(pair_indices, "i", "sign(x[i] * x[i - 1])")
    serial_corr = (
        f"{_array_sum(pair_indices, 'i', 'x[i] * x[i - 1]')} * 12 / ({k} * {k} - 1)"
    )
    z_scores = (
        _normal_score(symbol_chi2, dof),
        _normal_score(
            _array_sum("code.classes", "c", class_term), "(size(code.classes) - 1)"
        ),
        *(f"abs({statistic}) / sqrt({n} - 1)" for statistic in (runs, serial_corr)),
    )
    # Börjesson-Sundberg approximation of the normal distribution's upper tail.
    tail_prob = (
        "exp(-z * z / 2) / sqrt(2 * pi()) / (0.661D * z + 0.339D * sqrt(z * z + 5.51D))"
    )
    result = let(
        f"struct(code.name AS encoding, int(2 * log2({n} / {MIN_TOKEN_LENGTH})) AS length_class, "
        f"least(1D, 6 * {tail_prob}) AS p_value)",
        x=f"transform(split({token}, ''), c -> instr(code.alphabet, c) - ({k} + 1) / 2)",
        z=f"greatest({', '.join(z_scores)})",
    )
    return let(f"IF(code IS NULL, NULL, {result})", code=_detect_encoding(token))


def _array_sum(values: str, element_name: str, term: str) -> str:
    return f"aggregate({values}, 0D, (total, {element_name}) -> total + {term})"


def _normal_score(chi_squared: str, dof: str) -> str:
    """Build SQL that converts a chi-squared statistic to a z-score (Wilson-Hilferty transform)."""
    variance = f"(2 / (9 * {dof}))"
    return f"(cbrt({chi_squared} / {dof}) - 1 + {variance}) / sqrt({variance})"


def _detect_encoding(token: str) -> str:
    cases = [f"WHEN NOT ({token} RLIKE '[0-9]' AND {token} RLIKE '[A-Za-z]') THEN NULL"]
    for name, alphabet in ENCODINGS.items():
        char_classes = ", ".join(
            f"struct('{pattern}' AS pattern, {len(chars) / len(alphabet)}D AS share)"
            for pattern in ("[0-9]", "[a-z]", "[^0-9a-z]")
            if (chars := re.findall(pattern, alphabet))
        )
        cases.append(
            f"WHEN {full_match(token, f'[{re.escape(alphabet)}]+')} THEN struct('{name}' AS name, "
            f"'{alphabet}' AS alphabet, {len(alphabet)}D AS size, array({char_classes}) AS classes)"
        )
    return f"CASE {' '.join(cases)} END"


def _p_value_grade(p_value: str) -> str:
    return f"least({_MAX_GRADE}, floor(-{_GRADES_PER_HALVING} * log2({p_value})))"


def _fdr_cutoffs(docs: DataFrame, text: str, fdr: float) -> dict[str, int]:
    """Return the lowest grade rejected by Benjamini-Hochberg, per encoding and length class."""
    tokens = docs.selectExpr(
        f"explode(regexp_extract_all({text}, {literal(_TOKEN)}, 0)) AS token"
    )
    test_results = tokens.distinct().selectExpr(
        f"inline(array({randomness_test('token')}))"
    )
    by_grade = test_results.filter("encoding IS NOT NULL").groupBy(
        "encoding", "length_class", expr(f"{_p_value_grade('p_value')} AS grade")
    )
    stratum = "PARTITION BY encoding, length_class"
    cumulative = by_grade.count().selectExpr(
        "*",
        f"sum(count) OVER ({stratum} ORDER BY grade DESC) / sum(count) OVER ({stratum}) AS share",
    )
    alpha = f"{fdr}D / pow(2, length_class)"
    rejected = cumulative.filter(
        f"pow(2, -grade / {_GRADES_PER_HALVING}) <= {alpha} * share"
    )
    cutoffs = rejected.groupBy(concat_ws(" ", "encoding", "length_class")).agg(
        F.min("grade")
    )
    return dict(cutoffs.collect())


def _prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for the running sum or max of non-negative `values`, in log(n) doubling steps."""
    step = combine_template.format("v", "coalesce(get(done, i - shiftleft(1, bit)), 0)")
    scan = f"(done, bit) -> transform(done, (v, i) -> {step})"
    return let(
        f"aggregate(sequence(0, int(log2(size(items)))), items, {scan})", items=values
    )


def _match_spans(
    kind: str, pattern: str, group: int, predicate: str, whole_matches: bool = False
) -> str:
    """Build SQL for the spans of leftmost matches in `body` whose `m.token` passes `predicate`."""
    regex = literal(pattern)
    kind_order = [*SECRET_PATTERNS, RANDOM_KIND].index(kind)
    segment_lengths = (
        f"zip_with(split(body, {regex}), hits, "
        "(gap, hit) -> length(gap) + coalesce(length(hit), 0))"
    )
    start = f"stops[nth] - length({'hits[nth]' if whole_matches else 'token'})"
    matches = let(
        f"transform(regexp_extract_all(body, {regex}, {group}), "
        f"(token, nth) -> struct(token AS token, {start} AS start, stops[nth] AS stop))",
        hits=f"regexp_extract_all(body, {regex}, 0)",
        stops=_prefix_scan(segment_lengths, "{} + {}"),
    )
    span_fields = (
        f"m.start AS start, {kind_order} AS turn, '{kind}' AS kind, m.stop AS stop"
    )
    spans = (
        f"transform(filter({matches}, m -> {predicate}), m -> struct({span_fields}))"
    )
    return f"IF(body RLIKE {regex}, {spans}, array())"


def _secrets_expr(
    docs: DataFrame, text: str, fdr: float, whole_matches: bool = False
) -> str:
    cutoffs = _fdr_cutoffs(docs, text, fdr)
    entries = ", ".join(f"'{stratum}', {grade}" for stratum, grade in cutoffs.items())
    cutoff = f"CAST(map({entries}) AS map<string, int>)[concat_ws(' ', t.encoding, t.length_class)]"
    looks_random = let(
        f"t IS NOT NULL AND coalesce({_p_value_grade('t.p_value')} < {cutoff}, true)",
        t=randomness_test("m.token"),
    )
    spans = [
        _match_spans(
            kind, pattern, group, f"length(m.token) >= {min_length}", whole_matches
        )
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
    ]
    sorted_spans = f"sort_array(concat({', '.join(spans)}, {_match_spans(RANDOM_KIND, _TOKEN, 0, looks_random)}))"
    return let(
        f"transform({sorted_spans}, s -> struct(s.kind AS kind, s.start AS start, s.stop AS `end`))",
        body=text,
    )


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add `secrets`: spans (`kind`, `start`, `end`) in code points, sorted by start, then kind.

    `kind` is a key of `SECRET_PATTERNS`, or "random" for a long token in which `randomness_test`
    finds no structure. Significance cutoffs are computed over all distinct tokens in the corpus,
    per encoding and length class: among tokens rejected as structured, the expected fraction that
    is truly random stays below `false_discovery_rate`. Tests on longer tokens have more power, so
    the rate is halved for each successive length class. Spans of different kinds may overlap.

    An assignment's span covers only its value. With `whole_matches` it starts at the key name.

    Null or empty text yields no spans. Nulls in other columns have no effect, duplicate rows get
    identical spans, and empty input gives empty output. The text is scanned twice; only distinct
    tokens are shuffled.
    """
    secrets = _secrets_expr(
        docs, sanitize_text(text_column), false_discovery_rate, whole_matches
    )
    return with_struct_fields(docs, expr(f"struct({secrets} AS secrets)"))


def redact_secrets(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    false_discovery_rate: float = 0.05,
    text_column: str = "text",
) -> DataFrame:
    """Replace each span from `find_secrets` with `marker`, merging adjacent or overlapping spans.

    No columns are added. Text without secrets, including null text, is left unchanged.
    """
    text = sanitize_text(text_column)
    spans_column = unique_name(docs.columns, "_spans")
    secrets = _secrets_expr(docs, text, false_discovery_rate)
    with_spans = with_struct_fields(docs, expr(f"struct({secrets} AS {spans_column})"))

    def slice_text(start: str, stop: str) -> str:
        # Fixed-width UTF-32 can be sliced without a scan. Prepend a byte order mark (BOM) so that
        # decoding does not strip one that belongs to the text.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({stop} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    prev_end = "coalesce(get(reach, i - 1), 0)"
    segment = f"concat({slice_text(prev_end, 's.start')}, {literal(marker)})"
    segments = f"transform({spans_column}, (s, i) -> IF(i = 0 OR s.start > {prev_end}, {segment}, ''))"
    suffix = slice_text("array_max(reach)", "int(length(wide) / 4)")
    redacted = let(
        f"concat(array_join({segments}, ''), {suffix})",
        wide=f"encode({text}, 'UTF-32')",
        reach=_prefix_scan(f"{spans_column}.`end`", "greatest({}, {})"),
    )
    cleaned = expr(f"IF(size({spans_column}) = 0, {quote(text_column)}, {redacted})")
    return with_spans.withColumn(text_column, cleaned).drop(spans_column)

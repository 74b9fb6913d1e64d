"""SQL expressions that extract candidate PII spans and their features from a `text` column.

Each expression operates on a single row in roughly linear time in the text length, regardless of
the number of matches. Offsets are zero-based code point indices, and end offsets are exclusive.
"""

from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 40


def let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` within `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build SQL for the running sums or maxima of an array, computed in O(log n) passes."""
    previous = "so_far[i - shiftleft(1, pass)]"
    step = f"transform(so_far, (x, i) -> IF(i < shiftleft(1, pass), x, {combine}(x, {previous})))"
    passes = "sequence(0, int(log2(size(xs) + 1)))"
    return let("xs", values, f"aggregate({passes}, xs, (so_far, pass) -> {step})")


def luhn_remainder(digits: str) -> str:
    """Build SQL for the Luhn sum of a digit string modulo 10, which is 0 for a valid number."""
    weighted_digit = "(ascii(digit) - 48) * (1 + place % 2)"
    terms = (
        f"transform(split(reverse({digits}), ''), (digit, place) -> {weighted_digit})"
    )
    return f"pmod(aggregate({terms}, 0, (total, term) -> total + term - IF(term > 9, 9, 0)), 10)"


_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_PASSES_LUHN = (
    f"IF(length({_DIGITS}) BETWEEN 12 AND 19, {luhn_remainder(_DIGITS)} = 0, false)"
)
_HAS_VALID_OCTETS = (
    "forall(regexp_extract_all(m.value, '[0-9]+', 0), part -> double(part) <= 255)"
)

# Cheap prefilters on the whole text. Each lets most texts skip several regex scans.
HINTS = {
    "has_digit": "text RLIKE '[0-9]'",
    "has_at": "contains(text, '@')",
    "has_colon": "contains(text, ':')",
    "has_bracket": "contains(text, ']') OR contains(text, ')') OR contains(text, '}')",
    "has_dot_word": "contains(text, ' dot ') OR contains(text, ' DOT ')",
}


class CandidateGenerator(NamedTuple):
    """A rule that extracts leftmost, non-overlapping regex matches from texts satisfying `hint`.

    Matches that satisfy the `certain` predicate are redacted regardless of the model score.
    """

    kind: str
    hint: str
    pattern: str
    certain: str = "false"


# Quantifiers are possessive and matches are anchored to the start of a character run. This does
# not change the matches, but prevents quadratic backtracking and stack overflows on long runs.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "has_at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        certain=_HAS_VALID_OCTETS,
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        certain=f"length({_DIGITS}) >= 16 AND {_PASSES_LUHN}",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=f"length({_DIGITS}) BETWEEN 8 AND 15",
    ),
    # Internationalised and obfuscated email addresses.
    CandidateGenerator(
        "email",
        "has_at",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@| @ )[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    ),
    CandidateGenerator(
        "email",
        "has_bracket OR has_dot_word",
        r"(?i)(?<![\w.%+-])[\w.%+-]++(?: ?[\[({]at[\])}] ?| at )[\w-]++"
        r"(?:(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)[\w-]++)++",
    ),
    # Defanged IPv4 addresses, and IPv6 addresses.
    CandidateGenerator(
        "ip", "has_bracket", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|[\[(]\.[\])])[0-9]{1,3}){3}"
    ),
    CandidateGenerator(
        "ip",
        "has_colon",
        r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}::?){1,7}[0-9a-f]{1,4}(?![\w:])",
    ),
    # Card numbers that are shorter, use other separators or are adjacent to other numbers.
    CandidateGenerator("card", "has_digit", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        "has_digit",
        r"(?<![0-9])[0-9]{4}([ ./-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
    ),
    # Phone numbers that are followed by other numbers or have no country code.
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){5,14}(?![0-9])",
    ),
)

# Keywords that precede each PII kind, and keywords and units that surround non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write courriel correo",
    "ip": "ip host server client address login adresse",
    "card": "card visa mastercard amex payment karte carte tarjeta",
    "phone": "phone call tel mobile cell fax telefon téléphone teléfono",
}
NON_PII_KEYWORDS = (
    "version release build order invoice isbn serial id ref section total timestamp sku"
)
UNITS = "kg km ms bytes usd eur items people"


def _preceded_by(keywords: str) -> str:
    """Build SQL that checks for any of the keywords among the three words before the span."""
    return (
        rf"m.before RLIKE r'(?iU)\b({keywords.replace(' ', '|')})\b(\W+\w+){{0,2}}\W*$'"
    )


FEATURES = {
    "kind": "m.kind",
    "characters": "least(length(m.value), 24)",
    "digits": f"least(length({_DIGITS}), 20)",
    "digit_groups": "least(regexp_count(m.value, '[0-9]+'), 8)",
    "first_group": "least(length(regexp_extract(m.value, '[0-9]+', 0)), 6)",
    "first_digit": f"greatest(ascii({_DIGITS}) - 48, -1)",
    "passes_luhn": _PASSES_LUHN,
    "parts_fit_bytes": _HAS_VALID_OCTETS,
    "dots": "least(regexp_count(m.value, '[.]'), 5)",
    "spaces": "least(regexp_count(m.value, ' '), 5)",
    "full_ipv6": "contains(m.value, '::') OR regexp_count(m.value, ':') = 7",
    "country_code": "startswith(m.value, '+')",
    "brackets": r"m.value RLIKE r'[\[({]'",
    "spelled_dot": "m.value ILIKE '% dot %'",
    "at_sign": "contains(m.value, '@')",
    "like_date": r"m.value RLIKE r'^((19|20)\d\d\D\d\d?\D\d\d?|\d\d?\D\d\d?\D(19|20)\d\d)\b'",
    "like_years": r"m.value RLIKE r'^((1\d|20)\d\d\D?)++$'",
    "like_amount": r"m.value RLIKE r'^([1-9]\d{0,2}([ .]\d{3})++|\d++\.\d++)$'",
    "like_file": r"m.value RLIKE r'(?i)\.(png|jpe?g|gif|svg|css|js|\d+)$'",
    "glued_left": r"right(m.before, 2) RLIKE r'([\p{L}\d_/=#$€£]|\w[.-])\z'",
    "glued_right": r"m.after RLIKE r'^([\p{L}\d_%]|[.,/-]\w)'",
    "own_cue": "CASE m.kind "
    + " ".join(
        f"WHEN {index} THEN {_preceded_by(CONTEXT_KEYWORDS[kind])}"
        for index, kind in enumerate(KINDS)
    )
    + " END",
    "other_cue": _preceded_by(NON_PII_KEYWORDS),
    "unit_after": rf"m.after RLIKE r'(?i)^ ?({UNITS.replace(' ', '|')})\b'",
}


def _candidate_spans_sql(generator: CandidateGenerator) -> str:
    """Build SQL for one generator's candidate spans.

    Spark returns regex matches without offsets, so these are computed as a running sum of the
    lengths of the matches and the gaps between them.
    """
    pattern = f"r'{generator.pattern}'"
    match = (
        f"named_struct('kind', {KINDS.index(generator.kind)}, 'start', ends[i] - length(hit), "
        f"'end', ends[i], 'value', hit, 'before', right(gaps[i], {_CONTEXT_CHARS}), "
        f"'after', left(gaps[i + 1], {_CONTEXT_CHARS}))"
    )
    candidate = let(
        "m", match, f"named_struct('match', m, 'certain', {generator.certain})"
    )
    end_offsets = prefix_scan(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "try_add"
    )
    spans = let("ends", end_offsets, f"transform(hits, (hit, i) -> {candidate})")
    spans = let("gaps", f"split(text, {pattern})", spans)
    matches = f"IF({generator.hint}, regexp_extract_all(text, {pattern}, 0), array())"
    return let("hits", matches, f"IF(size(hits) > 0, {spans}, array())")


def candidates() -> str:
    """Build SQL for all candidate spans in a text: kind, start, end, certain and features.

    Requires the `HINTS` columns.
    """
    features = ", ".join(f"double({feature})" for feature in FEATURES.values())
    candidate_struct = (
        "named_struct('kind', m.kind, 'start', m.start, 'end', m.end, "
        f"'certain', proposal.certain, 'features', array({features}))"
    )
    all_spans = f"concat({', '.join(map(_candidate_spans_sql, CANDIDATE_GENERATORS))})"
    filtered_spans = (
        f"filter({all_spans}, p -> p.certain OR p.match.end - p.match.start > 5)"
    )
    return f"transform({filtered_spans}, proposal -> {let('m', 'proposal.match', candidate_struct)})"

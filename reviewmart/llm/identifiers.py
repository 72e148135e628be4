"""Rule-based detection of structured PII and other identifier-like strings.

All patterns run in linear time on any input.
"""

import re
from bisect import bisect_left
from itertools import accumulate

# PII kinds detected by the rules. Their order breaks ties between spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@_]|[\[(]at[\])]"

_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)
_SHORTEST_CANDIDATE, _LONGEST_CANDIDATE = 6, 254
# Matches digit groups, or word characters joined by address punctuation, including obfuscations such as "[at]".
_CANDIDATE_REGEX = re.compile(
    r"(?<![\w.-])(?:\+|\((?=[0-9]{1,5}\)))?[0-9]++(?:(?:[ ./-]|\) ?| \()[0-9]++){1,7}(?![\w@]|[.-]\w)"
    r"|@?\w++(?:(?:[.%+@-]++| ?[\[(](?:at|dot)[\])] ?)\w++)*+"
)


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to its (pattern, validator). The email pattern also consumes a local part
# with no domain, so the regex engine does not restart at each of its characters.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_mentions(text: str) -> list[tuple[int, int, str | None]]:
    """Return (start, end, kind) for each rule match, then for each candidate (kind ``None``) that overlaps no match.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is not retried.
    """
    rule_spans = sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in _RULES.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    running_max_end = [0, *accumulate((end for _, end, _ in rule_spans), max)]
    return rule_spans + [
        (*match.span(), None)
        for match in _CANDIDATE_REGEX.finditer(text)
        if not match[0].isalpha()
        and _SHORTEST_CANDIDATE <= len(match[0]) <= _LONGEST_CANDIDATE
        and _PREFILTER_REGEX.search(match[0])
        and running_max_end[bisect_left(rule_spans, (match.end(),))] <= match.start()
    ]

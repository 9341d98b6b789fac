"""Text cleaning as Spark column expressions.

Each step is one JVM-side ``regexp_replace`` or ``translate`` so the whole chain
stays inside whole-stage code generation; no Python runs per row.  The
patterns are valid both in Java regex (Spark) and in RE2, so the same strings
can be checked against another SQL engine.

Order matters: entities are removed before punctuation is turned into spaces
(which would break links and emoticons) and before lower-casing (which would
hide the upper-case reserved words).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, as inclusive code-point ranges: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS_RANGES = ((0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
             (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
# The same set as the body of a regex character class, and as a plain string.  \p{Z} holds all of it from U+0020 on
# but U+0085.  One category and single characters are tested much faster than a list of ranges.
WS = r"\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}\x{1D}\x{1E}\x{1F}\x{85}\p{Z}"
WS_CHARS = "".join(chr(c) for a, b in WS_RANGES for c in range(a, b + 1))

# Entity patterns.  URL: scheme or www. plus the following non-space run.
# Mention: @ plus ASCII word characters.  Hashtag: # plus Unicode letters,
# marks, digits or underscore.  Reserved: a run of upper-case RT / FAV at text
# start or after white space, each followed by white space, ':' or text end.
# Emoji: the pictograph, symbol and dingbat blocks plus VS16, ZWJ and keycap.
# Emoticon: ':' ';' '=' with optional '-' and brackets, or D P p / followed by
# white space or text end.
URL_PATTERN = rf"(?i)(?:https?://|www\.)[^{WS}]+"
MENTION_PATTERN = r"@[A-Za-z0-9_]+"
HASHTAG_PATTERN = r"#[\p{L}\p{M}\p{N}_]+"
RESERVED_PATTERN = rf"(?:^|[{WS}])(?:(?:RT|FAV)(?:[{WS}]+|:|\z))+"
EMOJI_PATTERN = r"[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{FE0F}\x{200D}\x{20E3}]"
SMILEY_PATTERN = rf"[:;=]-?(?:[()]+|[DPp/](?:[{WS}]|\z))"
WHITESPACE_RUN_PATTERN = rf"[{WS}]+"

# The nine punctuation marks that become spaces, and a run of them and white space.
PUNCTUATION = ".,!?:;=*-"
GAP_PATTERN = rf"[{WS}{PUNCTUATION}]+"

# Placeholders used when entities are marked instead of removed.
URL_TOKEN = "$URL$"
RESERVED_TOKEN = " $RESERVED$ "
MENTION_TOKEN = "$MENTION$"
HASHTAG_TOKEN = "$HASHTAG$"
EMOJI_TOKEN = "$EMOJI$"
SMILEY_TOKEN = " $SMILEY$ "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote_replacement(text: str) -> str:
    """Escape ``$`` and ``\\`` so Java's replacement syntax keeps them literal."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def strip_urls(c: Column | str) -> Column:
    """Remove links: http://, https:// or www. in any case plus the non-space run."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_mentions(c: Column | str) -> Column:
    """Remove @name mentions (ASCII letters, digits, underscore)."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def strip_hashtags(c: Column | str) -> Column:
    """Remove hashtags, word included, in any script."""
    return F.regexp_replace(_col(c), HASHTAG_PATTERN, "")


def _if_contains(c: Column, needles: tuple[str, ...], rewrite: Column) -> Column:
    """``rewrite`` only where ``c`` contains one of ``needles``; a plain substring
    test skips the regex on the many texts that cannot match."""
    test = c.contains(needles[0])
    for n in needles[1:]:
        test = test | c.contains(n)
    return F.when(test, rewrite).otherwise(c)


def strip_reserved(c: Column | str) -> Column:
    """Replace each run of the reserved words RT and FAV by one space."""
    c = _col(c)
    return _if_contains(c, ("RT", "FAV"), F.regexp_replace(c, RESERVED_PATTERN, " "))


def strip_emoji(c: Column | str) -> Column:
    """Remove emoji code points."""
    return F.regexp_replace(_col(c), EMOJI_PATTERN, "")


def strip_smileys(c: Column | str) -> Column:
    """Replace text emoticons by one space."""
    return F.regexp_replace(_col(c), SMILEY_PATTERN, " ")


def punctuation_to_space(c: Column | str) -> Column:
    """Turn each of . , ! ? : ; = * - into a space; length is unchanged."""
    return F.translate(_col(c), PUNCTUATION, " " * len(PUNCTUATION))


def collapse_whitespace(c: Column | str) -> Column:
    """Collapse every run of white space into one U+0020 space; no trimming."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN_PATTERN, " ")


def trim_whitespace(c: Column | str) -> Column:
    """Remove white space, in the wide sense above, at both ends."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def lower_trim(c: Column | str) -> Column:
    """Lower-case every character, then strip white space at both ends."""
    return trim_whitespace(F.lower(_col(c)))


def remove_entities(c: Column | str) -> Column:
    """Links, mentions, hashtags, reserved words, emoji and emoticons, in order."""
    out = strip_hashtags(strip_mentions(strip_urls(c)))
    return strip_smileys(strip_emoji(strip_reserved(out)))


def clean_text(c: Column | str) -> Column:
    """The full cleaning chain; null stays null and empty stays empty.

    Punctuation becomes space and runs of space become one U+0020 in a single pass; that leaves no
    other white space, so the final trim can be Spark's plain space trim.
    """
    return F.trim(F.lower(F.regexp_replace(remove_entities(c), GAP_PATTERN, " ")))


def tokenize_entities(c: Column | str) -> Column:
    """Replace entities with placeholders instead of removing them.

    Placeholders hold only ``$``, upper-case letters and spaces, none of which
    a later entity pattern matches on its own, so they are never rewritten.
    """
    out = F.regexp_replace(_col(c), URL_PATTERN, _quote_replacement(URL_TOKEN))
    out = _if_contains(out, ("RT", "FAV"), F.regexp_replace(out, RESERVED_PATTERN, _quote_replacement(RESERVED_TOKEN)))
    out = F.regexp_replace(out, MENTION_PATTERN, _quote_replacement(MENTION_TOKEN))
    out = F.regexp_replace(out, HASHTAG_PATTERN, _quote_replacement(HASHTAG_TOKEN))
    out = F.regexp_replace(out, EMOJI_PATTERN, _quote_replacement(EMOJI_TOKEN))
    return F.regexp_replace(out, SMILEY_PATTERN, _quote_replacement(SMILEY_TOKEN))


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts them)."""
    return F.char_length(_col(c))


# Name -> column function, for applying one step to a text table by name.
STEPS = {
    "strip_urls": strip_urls,
    "strip_mentions": strip_mentions,
    "strip_hashtags": strip_hashtags,
    "strip_reserved": strip_reserved,
    "strip_emoji": strip_emoji,
    "strip_smileys": strip_smileys,
    "tokenize_entities": tokenize_entities,
    "punctuation_to_space": punctuation_to_space,
    "collapse_whitespace": collapse_whitespace,
    "lower_trim": lower_trim,
    "clean_text": clean_text,
}

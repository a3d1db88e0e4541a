"""The comment text cleaner as Spark column expressions.

A comment body becomes, step by step:

1. ``normalize_whitespace`` - every run of white space collapses to one space.
2. ``strip_links``          - markdown link brackets, ``(http...)`` link targets
   and bare URLs that are followed by a space are removed; anchor text stays.
3. ``fold_characters``      - lower-cased, then every character other than a
   letter, a space or one of ``,.!?:;`` is deleted (no gap is left, so
   ``don't`` becomes ``dont``).
4. ``tokenize``             - runs of letters and single punctuation marks.

From the token array come the parsed text (tokens joined by spaces) and the
1-, 2- and 3-grams. N-grams join adjacent words with ``_`` and never span a
punctuation token. The term bag that the classifier reads is the unigrams,
then the bigrams, then the trigrams, where an order with no grams contributes
one empty string.

Everything here is a built-in expression (Java regular expressions and
higher-order array functions), so it runs inside whole-stage code generation
with no Python worker. A NULL body gives NULL everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, as one character class: U+0009..U+000D, U+001C..U+001F, U+0085
# and every Unicode separator (general category Z, e.g. U+00A0, U+2028).
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
# Markdown link brackets.
BRACKET = r"[\[\]]"
# A parenthesised link target such as "(https://example.org/a)".
LINK_TARGET = r"\(http[^)]*\)"
# A bare URL followed by one space (white space is already a single space).
BARE_URL = r"http[^ ]*[ ]"
# The six punctuation marks kept as tokens of their own.
PUNCTUATION = [",", ".", "!", "?", ":", ";"]
# Anything that is not a letter, a space or one of the six marks.
NOISE = r"[^\p{L},.!?:; ]"
# A token: a run of letters, or one punctuation mark.
TOKEN = r"\p{L}+|[,.!?:;]"
# Joins tokens when n-grams are read from text; the cleaner never leaves one in a token.
GRAM_SEPARATOR = "_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each maximal run of white space to a single space; no trimming."""
    return F.regexp_replace(_col(text), SPACE, " ")


def strip_links(text: Column | str) -> Column:
    """Delete brackets, then ``(http...)`` targets, then replace ``http... `` by a space.

    Expects white space already normalised. Matching is case-sensitive, and a
    URL at the very end of the text (no space after it) stays.
    """
    no_brackets = F.regexp_replace(_col(text), BRACKET, "")
    no_targets = F.regexp_replace(no_brackets, LINK_TARGET, "")
    return F.regexp_replace(no_targets, BARE_URL, " ")


def fold_characters(text: Column | str) -> Column:
    """Lower-case with full Unicode rules, then delete all but letters, spaces and marks."""
    return F.regexp_replace(F.lower(_col(text)), NOISE, "")


def clean(text: Column | str) -> Column:
    """Steps 1 to 3 of the cleaner: raw body to folded text."""
    return fold_characters(strip_links(normalize_whitespace(text)))


def tokenize(folded: Column | str) -> Column:
    """Split folded text into letter runs and single punctuation tokens, in order."""
    return F.regexp_extract_all(_col(folded), F.lit(TOKEN), 0)


def parsed_text(tokens: Column | str) -> Column:
    """All tokens, punctuation included, joined by single spaces."""
    return F.array_join(_col(tokens), " ")


def gram_text(tokens: Column | str) -> Column:
    """Tokens joined by ``_``, the form n-grams are read from.

    The cleaner deletes every ``_`` from the text, so the separator never
    occurs inside a token.
    """
    return F.array_join(_col(tokens), GRAM_SEPARATOR)


def ngram_pattern(n: int) -> str:
    """A regular expression whose group 1 is each run of ``n`` adjacent words in gram text.

    The match is zero-width (a look-ahead at every token start), so overlapping
    n-grams are all found; a punctuation token breaks the run.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    words = r"\p{L}+" + r"(?:_\p{L}+)" * (n - 1)
    return rf"(?<![^_])(?=({words})(?![^_]))"


def ngrams_from_gram_text(text: Column | str, n: int) -> Column:
    """Adjacent word n-grams, in order, from gram text (tokens joined by ``_``)."""
    return F.regexp_extract_all(_col(text), F.lit(ngram_pattern(n)), 1)


def ngrams(tokens: Column | str, n: int) -> Column:
    """Adjacent word n-grams joined by ``_``, never spanning punctuation, from a token array.

    Prefer projecting ``gram_text`` once and calling ``ngrams_from_gram_text``
    per order when several orders are needed.
    """
    return ngrams_from_gram_text(gram_text(tokens), n)


def joined(grams: Column) -> Column:
    """Grams joined by single spaces; an empty list gives the empty string."""
    return F.array_join(grams, " ")


def pad_empty(grams: Column) -> Column:
    """Replace an empty gram list by one empty string, as a split of "" would give."""
    return F.when(F.size(grams) == 0, F.array(F.lit(""))).otherwise(grams)


def term_bag_from_grams(unigrams: Column, bigrams: Column, trigrams: Column,
                        pad: bool = True) -> Column:
    """Unigrams, then bigrams, then trigrams; with ``pad`` an empty order adds ``""``."""
    if pad:
        return F.concat(pad_empty(unigrams), pad_empty(bigrams), pad_empty(trigrams))
    return F.concat(unigrams, bigrams, trigrams)


def term_bag_expr(text: Column | str, pad: bool = True) -> Column:
    """Raw body to its term bag as a single expression.

    Convenient for SQL functions; in DataFrame code prefer
    ``operators.text.with_term_bag``, which projects the token array once.
    """
    grams = gram_text(tokenize(clean(text)))
    return term_bag_from_grams(*[ngrams_from_gram_text(grams, n) for n in (1, 2, 3)], pad)

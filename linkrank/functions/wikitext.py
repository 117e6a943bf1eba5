"""Column expressions that read wiki XML blocks and wikitext link markup.

Everything here is a built-in Spark expression, so parsing runs inside the
executors' generated code and never in Python.  The rules:

* a block is *usable* when it contains ``</page>`` and a ``<title>…</title>``;
* the title is the first ``<title>…</title>``, entities left encoded;
* the body starts after the first ``<text …>`` tag (a self-closing
  ``<text … />`` counts) and runs to the nearest following ``</text>``; it is
  empty when no ``</text>`` follows;
* in the body each space becomes ``_`` and every shortest ``[…]`` on one
  line is a *token* (``[[A]]`` gives the token ``[[A]``);
* a token is an *article link* when its inner part (the token without a
  leading ``[[``, or else ``[``) has at least two characters, the token at
  most 100, the inner part does not start with a rejected character, and the
  token holds none of the rejected characters (namespaces, URLs, lists and
  entities such as ``&amp;`` are thereby excluded);
* the *target* is the inner part up to its first ``]``, ``|`` or ``#``, with
  whitespace turned into ``_``; empty targets are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_END_TAG = "</page>"
TITLE_PATTERN = r"(?s)<title>(.*?)</title>"
BODY_PATTERN = r"(?s)<text[^>]*>(.*?)</text>"
# A non-self-closing <text> tag with no closing </text> anywhere after it.
UNCLOSED_BODY_PATTERN = r"(?s)<text(?:[^>]*[^>/])?>(?!.*</text>)"
# One token: '[' then the fewest characters (never a line terminator) up to the next ']'.
TOKEN_PATTERN = r"\[.+?\]"
LEADING_BRACKETS_PATTERN = r"^\[\[?"
TARGET_PATTERN = r"^([^\]|#]*)"
WHITESPACE_PATTERN = r"(?U)\s"
TIMESTAMP_PATTERN = r"(?s)<timestamp>(.*?)</timestamp>"
# Only a body that starts with the marker redirects; the link's target must end in ']', '|' or '#'.
REDIRECT_PATTERN = r"^(?U:\s*)(?i:#REDIRECT)(?U:\s*)\[\[([^\]|#]+)[\]|#]"

# Link rules: a token's inner part may not start with any of these characters
# (section anchors and punctuation) ...
REJECTED_FIRST_CHARACTERS = "#,.&'-{"
# ... and the token may not contain any of these anywhere (namespaces and URLs,
# comma lists, HTML entities).
REJECTED_CHARACTERS = ":,&"
MIN_INNER_LENGTH = 2
MAX_TOKEN_LENGTH = 100

_REJECTED_FIRST = "^[" + REJECTED_FIRST_CHARACTERS.replace("-", r"\-") + "]"
_REJECTED_ANY = "[" + REJECTED_CHARACTERS + "]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete_block(record) -> Column:
    return _col(record).contains(PAGE_END_TAG)


def has_title(record) -> Column:
    return _col(record).rlike(TITLE_PATTERN)


def is_usable_block(record) -> Column:
    return is_complete_block(record) & has_title(record)


def has_unclosed_body(record) -> Column:
    return _col(record).rlike(UNCLOSED_BODY_PATTERN)


def block_title(record) -> Column:
    return F.regexp_extract(_col(record), TITLE_PATTERN, 1)


def block_body(record) -> Column:
    """Body of the first revision; empty when its text never closes."""
    return F.regexp_extract(_col(record), BODY_PATTERN, 1)


def title_to_name(title) -> Column:
    """Page name of a title: every whitespace character becomes ``_``."""
    return F.regexp_replace(_col(title), WHITESPACE_PATTERN, "_")


def link_tokens(body) -> Column:
    """Array of every bracketed token of a body, after spaces became ``_``."""
    return F.regexp_extract_all(F.translate(_col(body), " ", "_"), F.lit(TOKEN_PATTERN), 0)


def token_inner(token) -> Column:
    return F.regexp_replace(_col(token), LEADING_BRACKETS_PATTERN, "")


def is_article_link(token) -> Column:
    token = _col(token)
    inner = token_inner(token)
    return (
        (F.length(inner) >= MIN_INNER_LENGTH)
        & (F.length(token) <= MAX_TOKEN_LENGTH)
        & ~inner.rlike(_REJECTED_FIRST)
        & ~token.rlike(_REJECTED_ANY)
    )


def link_target(token) -> Column:
    """Target page name of an article-link token (may be empty)."""
    cut = F.regexp_extract(token_inner(token), TARGET_PATTERN, 1)
    return F.regexp_replace(cut, WHITESPACE_PATTERN, "_")


def link_targets(body) -> Column:
    """Array of the targets of every article link of a body, in text order.

    Uses higher-order array functions so a block stays one row until the
    caller decides to explode it (for example after de-duplicating blocks,
    which then moves only link names across the network, not bodies).
    """
    kept = F.filter(link_tokens(body), lambda t: is_article_link(t))
    targets = F.transform(kept, lambda t: link_target(t))
    return F.filter(targets, lambda d: d != F.lit(""))


def link_label(token) -> Column:
    """The text a reader sees for an article-link token: its label, or else the name it links to."""
    shown = F.regexp_extract(token_inner(token), r"^([^\]]*)", 1)
    return F.trim(F.translate(F.regexp_replace(shown, r"^[^|]*\|", ""), "_", " "))


def first_timestamp(record) -> Column:
    """Content of the block's first time stamp; null when it has none."""
    record = _col(record)
    return F.when(record.rlike(TIMESTAMP_PATTERN), F.regexp_extract(record, TIMESTAMP_PATTERN, 1))


def redirect_target(body) -> Column:
    """Page name that a body redirects to; null when it is no redirect."""
    target = F.regexp_extract(_col(body), REDIRECT_PATTERN, 1)
    return F.when(target != "", title_to_name(target))

"""Readable titles, report labels and short summaries.

Raw titles keep underscores for spaces and percent escapes for other bytes.
Decoding is for display only: pages are always identified by the raw title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '%' that does not start a two-hex-digit escape stays a literal percent sign.
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"
# End of a sentence: '.', '!' or '?' followed by white space or the end of text.
SENTENCE_END = r"[.!?](?=\s|\z)"
TWO_SENTENCES = r"(?s)^(.*?" + SENTENCE_END + r".*?" + SENTENCE_END + r")"
NO_SUMMARY = "no sum up"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_title(page: Column | str) -> Column:
    """Raw title to readable title.

    Underscores become spaces, then each ``%XX`` escape is decoded once as
    UTF-8.  ``+`` and a ``%`` not followed by two hex digits are kept as they
    are, and bytes that are not valid UTF-8 become U+FFFD.  Spark's URL
    decoder would read ``+`` as a space and fail on a stray ``%``, so both are
    escaped first.
    """
    text = F.replace(_col(page), F.lit("_"), F.lit(" "))
    text = F.replace(text, F.lit("+"), F.lit("%2B"))
    text = F.regexp_replace(text, STRAY_PERCENT, "%25")
    return F.try_url_decode(text)


def display_label(title: Column | str, projectcode: Column | str) -> Column:
    """``title (projectcode)``, as shown next to a chart."""
    return F.concat(_col(title), F.lit(" ("), _col(projectcode), F.lit(")"))


def first_sentences(text: Column | str) -> Column:
    """Text cut just after its second sentence end; the whole text if it has fewer."""
    t = _col(text)
    cut = F.regexp_extract(t, TWO_SENTENCES, 1)
    return F.when(cut == "", t).otherwise(cut)

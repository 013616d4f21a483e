"""Column expressions for cleaning and tokenising Vietnamese FAQ text.

All of these are built-in Spark expressions (Java regexes), so they stay inside
whole-stage code generation. Java's ``\\w`` is ASCII-only, so word characters
are spelled out as Unicode letters, numbers and the underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space, the
# Ogham space mark, the en/em space family U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)

# One word character: a Unicode letter, a Unicode number or the underscore.
WORD_CLASS = "\\p{L}\\p{N}_"

# A term is a maximal run of two or more word characters.
TERM_PATTERN = f"[{WORD_CLASS}]{{2,}}"

# Tokens a CSV export uses for a missing value; a cell equal to one of them
# (whole value, case-sensitive, untrimmed) is read as null.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# The phrases a speech recogniser puts in place of a transcript when it fails:
# "could not recognise" and "connection error".
NOT_RECOGNIZED_PHRASE = "Không thể nhận diện"
CONNECTION_ERROR_PHRASE = "Lỗi khi kết nối"
# The message for a recording that produced no audio ("no audio received").
NO_AUDIO_MESSAGE = "Không thu được âm thanh"

# The prompt sent to the text generator for a low-confidence question:
# "Question: <text>" then "Please give a short answer in Vietnamese."
FALLBACK_PROMPT_PREFIX = "Câu hỏi: "
FALLBACK_PROMPT_SUFFIX = "\nVui lòng cung cấp câu trả lời ngắn gọn bằng tiếng Việt."


def clean_content(col: Column | str) -> Column:
    """The content cleaner for stored and incoming questions.

    Steps, in order:
      1. delete tags ``<...>`` without leaving a space (prose such as
         ``ALT < 40 ... > 50`` is read as a tag too);
      2. Unicode lower case;
      3. delete every line that starts with ``http://`` or ``https://`` together
         with the CR/LF characters after it; only LF starts a line;
      4. every character other than letters, numbers, ``_ . : , ?`` becomes a
         space (line breaks, ``!``, combining marks included);
      5. delete each run that directly follows a ``.`` or ``?``, contains
         neither, and ends with ``?`` (a follow-on question);
      6. squeeze spaces and trim;
      7. two or three dots become one, in one left-to-right pass.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, "<[^>]+>", "")
    c = F.lower(c)
    c = F.regexp_replace(c, "(?md)^https?://.*[\\r\\n]*", "")
    c = F.regexp_replace(c, f"[^{WORD_CLASS}.:,?]", " ")
    c = F.regexp_replace(c, "(?<=[.?])[^.?]*\\?", "")
    c = F.trim(F.regexp_replace(c, " {2,}", " "))
    return F.regexp_replace(c, "\\.{2,3}", ".")


def clean_simple(col: Column | str) -> Column:
    """The alternative cleaning mode: lower case, every ``.`` becomes ``,``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), ".", ",")


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def split_whitespace(col: Column | str) -> Column:
    """Split on runs of Unicode white space, ignoring leading and trailing runs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def terms(col: Column | str) -> Column:
    """Array of terms: lower-case, then every run of 2+ word characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), 0)


def null_if_missing(col: Column | str) -> Column:
    """Null when the value is exactly one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def fallback_prompt(col: Column | str) -> Column:
    """The generator prompt for a question text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(FALLBACK_PROMPT_PREFIX), c, F.lit(FALLBACK_PROMPT_SUFFIX))

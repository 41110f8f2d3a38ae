"""Text statistics computed with built-in Spark functions and without a shuffle."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoplake.functions.values import let
from shoplake.llm import documents

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to in a is that it for was with
    der die und den von zu das mit nicht ist
    le la les de des et un une du est
    el los las que y en del por con para
""".split()

_SENTENCE_END = r"""[.!?…。！？]["'”’»)]?\s*$"""


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return doc_id, text_hash and these counts for each row, all zero for a text without words.

    n_words            runs of characters other than ASCII whitespace
    word_chars         code points in words
    n_symbols          characters in `#*$%&|<>`
    n_dup_lines        non-blank lines that duplicate an earlier line
    n_repeat_words     words covered by 8-word windows that occur more than once in the text
    n_distinct_words   distinct words
    n_doubled_words    words equal to the previous word
    n_stop_words       distinct stop words
    n_letters          letters, including combining marks
    n_capitals         uppercase letters
    n_odd_words        words containing a character that is rare in prose
    n_lines            non-blank lines
    n_sentence_lines   lines that end with terminal punctuation
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_columns = {
        "words": documents.split_on_whitespace(text),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    }
    word_chars = length(array_join(words, ""))
    counts = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": _count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - _distinct(lines),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": _distinct(words),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_stop_words": size(array_intersect(words, lit(STOP_WORDS))),
        "n_letters": word_chars - _count_matches(text, r"[^\p{L}\p{M}\s]"),
        "n_capitals": _count_matches(text, r"\p{Lu}"),
        "n_odd_words": _count_matches(text, r"[#$%&*+<=>@\\^_`{|}~\ufffd]\S*"),
        "n_lines": size(lines),
        "n_sentence_lines": size(F.filter(lines, _has_sentence_ending)),
    }
    return (
        docs.select(documents.doc_id(), documents.text_hash(), documents.valid_text())
        .withColumns(split_columns)
        .select(
            "doc_id",
            "text_hash",
            *(c.cast("long").alias(name) for name, c in counts.items())
        )
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _distinct(values: Column) -> Column:
    return size(array_distinct(values))


def _has_sentence_ending(line: Column) -> Column:
    return right(line, lit(8)).rlike(_SENTENCE_END)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Most texts have none, so the windows are only sorted when their hashes contain a duplicate.
    """

    def window_at(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    window_count = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), window_count)
    windows = transform(
        starts, lambda i: struct(window_at(i).alias("words"), i.alias("start"))
    )
    repeated_starts = let(sort_array(windows), _duplicate_window_starts)
    return (
        when(window_count < 2, 0)
        .when(_distinct(_window_hashes(words)) == size(words), 0)
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by repeatedly doubling the window width.

    Windows are truncated at the end of the text.
    """

    def make_doubling_step(width: int) -> Callable[[Column], Column]:
        return lambda hashes: zip_with(
            hashes,
            F.slice(hashes, width + 1, size(hashes)),
            lambda a, b: xxhash64(a, b),
        )

    widths = (1 << level for level in range(REPEAT_WINDOW.bit_length() - 1))
    return reduce(let, map(make_doubling_step, widths), words)


def _duplicate_window_starts(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        prev_window = get(windows, i - 1)
        next_window = get(windows, i + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(lit(REPEAT_WINDOW), start - get(starts, i - 1))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, n: acc + n
    )

"""Text normalization and blocking keys for fuzzy matching of names and titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    flatten,
    floor,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    substr,
    transform,
    translate,
    trim,
)

# Lowercase accented letters and their ASCII equivalents, aligned by position.
ACCENTED_LETTERS = "àáâãäåāçèéêëēìíîïīñòóôõöøōùúûüūýÿ"
UNACCENTED_LETTERS = "aaaaaaaceeeeeiiiiinooooooouuuuuyy"


def name_key(name: Column) -> Column:
    """Normalize a name by lowercasing, trimming and collapsing repeated spaces."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words and numbers, in order, treating punctuation as a delimiter."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def spelling_key(text: Column) -> Column:
    """Normalize text to lowercase words without punctuation or common Latin accents."""
    joined = array_join(tokenize_words(text), " ")
    without_diacritics = regexp_replace(joined, r"\p{InCombiningDiacriticalMarks}", "")
    return translate(without_diacritics, ACCENTED_LETTERS, UNACCENTED_LETTERS)


def build_affix_blocking_keys(text: Column) -> Column:
    """Build blocking keys from prefixes and suffixes just under half the length of the string.

    A single edit leaves at least one key intact. Two key lengths are used so that a string also
    matches candidates that are one character shorter.
    """
    lengths = [floor((length(text) - offset) / 2).cast("int") for offset in (1, 2)]
    return array_distinct(
        array(*(affix(text, n) for affix in (left, right) for n in lengths))
    )


def build_single_edit_patterns(text: Column) -> Column:
    """Build patterns that overlap for two strings if and only if they are at most one edit apart.

    An edit is a substitution, deletion, insertion or transposition of adjacent characters.
    """

    def build_patterns_at(position: Column) -> Column:
        prefix = left(text, position)
        char, next_char = (substr(text, position + i, lit(1)) for i in (1, 2))
        sorted_pair = concat(
            lit("~"), least(char, next_char), greatest(char, next_char)
        )
        return array(
            concat(prefix, lit("?"), substr(text, position + 1)),
            concat(prefix, lit("?"), substr(text, position + 2)),
            concat(prefix, sorted_pair, substr(text, position + 3)),
        )

    return flatten(transform(sequence(lit(0), length(text)), build_patterns_at))

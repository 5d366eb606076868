"""Merkle tree document fingerprints, built with native DataFrame functions only.

The root is the SHA-256 of the section digests. Each section hashes its paragraph digests, and each
paragraph hashes its sentence digests. Equal roots imply equal texts, and differing subtrees show
where a text was edited.

Each line is a paragraph. Sections use content-defined chunking: a section ends after a blank line
or after a paragraph whose digest meets the boundary condition (about one in eight). Inserting a
paragraph therefore affects only the section that contains it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_prepend,
    concat_ws,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import sanitize_text

# Every character of a paragraph belongs to exactly one match.
_SENTENCE_PATTERN = "[^.!?。]++[.!?。]*+|[.!?。]++"

# Fingerprints truncate every non-root digest to this many hex digits.
_SHORT_DIGEST_LENGTH = 12


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text as a ``(root, sections)`` struct.

    Each section is ``(digest, paragraphs)``, and each paragraph is ``(digest, line, sentences)``
    with zero-based line numbers.
    """
    paragraphs = transform(split(text, "\n"), _build_paragraph_node)
    return _let(
        _let(paragraphs, _build_section_nodes),
        lambda sections: struct(
            _hash_node("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def compute_fingerprint(text: Column) -> Column:
    """Serialise the Merkle tree of a text as a string.

    The format is ``root/section:paragraph.sentence.sentence:paragraph.sentence/...``.
    """

    def truncate(digest: Column) -> Column:
        return substring(digest, 1, _SHORT_DIGEST_LENGTH)

    def format_paragraph(node: Column) -> Column:
        return concat_ws(
            ".", truncate(node["digest"]), transform(node["sentences"], truncate)
        )

    def format_section(node: Column) -> Column:
        return concat_ws(
            ":",
            truncate(node["digest"]),
            transform(node["paragraphs"], format_paragraph),
        )

    return _let(
        merkle_tree(text),
        lambda tree: concat_ws(
            "/", tree["root"], transform(tree["sections"], format_section)
        ),
    )


def get_root_digest(fingerprint: Column) -> Column:
    """Extract the root digest from a :func:`compute_fingerprint` result."""
    return substring_index(fingerprint, "/", 1)


def compute_fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two fingerprints' node sets. Only equal texts score 1."""

    def extract_digests(fingerprint: Column) -> Column:
        dot_separated = replace(
            replace(fingerprint, lit("/"), lit(".")), lit(":"), lit(".")
        )
        return array_distinct(split(dot_separated, r"\."))

    def dice_coefficient(pair: Column) -> Column:
        return (
            2
            * size(array_intersect(pair[0], pair[1]))
            / (size(pair[0]) + size(pair[1]))
        )

    similarity = _let(
        array(extract_digests(left), extract_digests(right)), dice_coefficient
    )
    return when(get_root_digest(left) == get_root_digest(right), 1.0).otherwise(
        similarity
    )


def find_added_lines(tree: Column, base_tree: Column) -> Column:
    """Return the numbers of the lines added in ``tree`` relative to ``base_tree``.

    Both arguments are :func:`merkle_tree` results. Only sections with no match in the other tree
    are compared. Paragraphs that only moved do not count as added.
    """

    def diff_trees(trees: Column) -> Column:
        sections = trees[0]["sections"]
        base_sections = trees[1]["sections"]
        changed = flatten(_find_unmatched_nodes(sections, base_sections)["paragraphs"])
        replaced = flatten(_find_unmatched_nodes(base_sections, sections)["paragraphs"])
        return _let(
            array(changed, replaced),
            lambda pair: _find_unmatched_nodes(pair[0], pair[1])["line"],
        )

    return _let(array(tree, base_tree), diff_trees)


def with_fingerprints(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add or replace column ``name`` with the fingerprint of the full text in column ``text``.

    Null text is treated as empty. Equal texts, including duplicate rows, get equal fingerprints.
    Fingerprint length grows with the number of sentences. Empty input produces empty output.
    """
    return docs.withColumn(name, compute_fingerprint(sanitize_text(text)))


def locate_edits(versions: DataFrame, before_col: str, after_col: str) -> DataFrame:
    """Diff two text columns, adding ``unchanged``, ``removed_lines`` and ``added_lines``.

    Line numbers are zero-based and refer to ``before_col`` for removed lines and ``after_col`` for
    added lines. Null text is treated as empty. Existing columns with the output names are replaced.
    """

    def build_diff(trees: Column) -> Column:
        return struct(
            (trees[0]["root"] == trees[1]["root"]).alias("unchanged"),
            find_added_lines(trees[0], trees[1]).alias("removed_lines"),
            find_added_lines(trees[1], trees[0]).alias("added_lines"),
        )

    trees = transform(
        array(sanitize_text(before_col), sanitize_text(after_col)), merkle_tree
    )
    base_df = versions.drop("unchanged", "removed_lines", "added_lines")
    return base_df.select("*", inline(array(_let(trees, build_diff))))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), body)[0]


def _hash_node(level: str, children: Column) -> Column:
    """Hash a node, prefixing its level so that raw text cannot collide with an internal node."""
    return sha2(concat_ws(" ", lit(level), children), 256)


def _build_paragraph_node(line: Column, number: Column) -> Column:
    sentences = regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0)
    return _let(
        transform(sentences, lambda sentence: _hash_node("sentence", sentence)),
        lambda sentence_digests: struct(
            _hash_node("paragraph", sentence_digests).alias("digest"),
            number.alias("line"),
            sentence_digests.alias("sentences"),
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_boundary = (size(paragraph["sentences"]) == 0) | (paragraph["digest"] < "2")
        return is_boundary | (paragraph["line"] == size(paragraphs) - 1)

    def split_sections(end_lines: Column) -> Column:
        prev_end_lines = F.slice(array_prepend(end_lines, -1), 1, size(end_lines))
        return zip_with(
            prev_end_lines, end_lines, lambda a, b: F.slice(paragraphs, a + 2, b - a)
        )

    return transform(
        _let(F.filter(paragraphs, is_section_end)["line"], split_sections),
        lambda children: struct(
            _hash_node("section", children["digest"]).alias("digest"),
            children.alias("paragraphs"),
        ),
    )


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose digest does not appear in ``other_nodes``."""
    return _let(
        array_except(nodes["digest"], other_nodes["digest"]),
        lambda unmatched: F.filter(
            nodes, lambda node: array_contains(unmatched, node["digest"])
        ),
    )

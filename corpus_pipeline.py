"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages but the last preserve the columns of ``docs``. Null text is treated as empty, other
nulls and extra columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from tallyhouse.llm.corpus import read_table, store, nest_original_row
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.queries import with_tokens_and_digests


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The language model is trained on rows with a ``lang`` label. If there are none, the input is
    returned unchanged. Duplicate rows are either all kept or all dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(nest_original_row(docs), model)
    return predictions.filter(~col("ambiguous")).select("original.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is recomputed. Rows with the same id are not deduplicated against each other.
    """
    # Clear the nested copy of the text, since joining rows to their bitmaps may shuffle them.
    without_text = col("original").withField("text", lit(""))
    deduped = drop_repeated_lines(
        nest_original_row(docs).withColumn("original", without_text)
    )
    retained = deduped.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    row = col("original").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast(docs.schema["n_chars"].dataType))
    return retained.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% Jaccard similarity of their 5-word shingles. Duplicate rows are
    reduced to one. Documents with no words are not considered duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Duplicate rows are either all kept or all dropped. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids``, ``ids_sha256`` and ``decoded_sha256`` to every row.

    Input columns with these names are overwritten, and any ``decoded`` column is dropped.
    """
    return with_tokens_and_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

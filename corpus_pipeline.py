"""From raw documents to shuffled shards of token ids: filter by language, remove repeats, mix the sources, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage without truncating any
text. Stages select the ``documents`` columns and drop any extra columns, regardless of name; all but the last return
that same schema. All columns are nullable. Every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.jaccard_join import drop_near_duplicates
from tillscope.llm.language_id import LETTER, fit_languages
from tillscope.llm.line_dedup import remove_repeated_chunks
from tillscope.llm.pieces import encode_pieces, load_vocabulary
from tillscope.llm.queries import STANDARD_MIXTURE
from tillscope.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tillscope.session import build_session, resolve_output_dir
from tillscope.sources.storage import write_table

# The predicted language must be more probable than all others combined, including unknown languages.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents, keep confident predictions, and write them to ``lang``.

    Drops texts that are null, contain no letters, or tie between two languages. If no document is labelled, no
    classifier can be trained and every text containing a letter is kept. Duplicate rows are all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_languages(docs)
    if not model.trees:
        return docs.where(F.col("text").rlike(LETTER))
    confident_df = model.identify(docs).where(F.col("score") > MIN_LANGUAGE_SCORE)
    return confident_df.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence, and recompute ``n_chars``.

    Drops documents left blank by deduplication. Null texts, empty texts and duplicate rows pass through unchanged.
    """
    deduplicated_df = remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = deduplicated_df.where(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Documents match when their five-word shingles have a Jaccard similarity of at least 0.8. Documents with a null id
    or no words never match and are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), threshold=0.8, shingle_words=5
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the standard source mixture, producing one shuffled shard per partition.

    A document sampled twice appears as two identical rows. A null source is treated as a separate source, and
    documents with no words are never sampled.
    """
    return STANDARD_MIXTURE.apply(docs.select(*DOCUMENT_COLUMNS)).select(
        *DOCUMENT_COLUMNS
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and verify that they decode back to it. Null text yields null ids."""
    return encode_pieces(docs.select(*DOCUMENT_COLUMNS), load_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet to ``output/<stage>`` and read back for the next, so completed stages survive
    executor loss. If ``output`` is omitted, tables are written to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = resolve_output_dir(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    given = parser.parse_args()
    run(build_session(), given.data, given.output)

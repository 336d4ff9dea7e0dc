"""Predefined queries that each apply one operator to a whole standard table. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.embedding_dedup import near_duplicate_vectors
from tillscope.llm.jaccard_join import jaccard_components
from tillscope.llm.language_id import fit_languages
from tillscope.llm.line_dedup import remove_repeated_chunks
from tillscope.llm.mixing import Mixture, cyclic_weights
from tillscope.llm.page_text import extract_main_text
from tillscope.llm.pieces import encode_pieces, load_vocabulary
from tillscope.llm.secret_scan import REGEX_RULES, find_secrets
from tillscope.llm.tables import read_corpus_table

# Source weights cycle through 3, 1, 2, with a budget of 1.5 times the corpus and at most two epochs per source.
STANDARD_MIXTURE = Mixture(cyclic_weights([3, 1, 2]), budget=1.5, max_epochs=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of regex matches, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in REGEX_RULES
        ),
        F.sha2(
            format_spans(filter_by_kind(*(rule.kind for rule in REGEX_RULES))), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85, shingle_words=4
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_languages(docs.where("NOT held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length, and the number of lines removed by comparison and by markup."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "shared_lines",
        "marked_lines",
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments under the standard mixture."""
    return STANDARD_MIXTURE.plan(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("shards")).alias("taken"),
        "source",
        "shards",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as piece ids with 10% BPE-dropout, and report whether they round-trip to its text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, load_vocabulary(model_path))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label (cosine similarity of at least 0.93) and flag which to keep."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )

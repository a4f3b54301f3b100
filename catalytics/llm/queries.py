"""Named queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalytics.functions.sql import to_aliased_columns
from catalytics.llm import corpus, mixing, packing, url_filter, vector_search
from catalytics.llm.frames import create_session_temp_dir
from catalytics.llm.language_id import identify_languages, train_tagger
from catalytics.llm.quality import evaluate_quality
from catalytics.llm.simhash import find_near_duplicates
from catalytics.llm.suffix_dedup import cut_repeated_spans
from catalytics.llm.token_counts import count_tokens
from catalytics.llm.training_shards import write_shards
from catalytics.llm.vocabularies import (
    ByteTokenizer,
    read_piece_scores,
    vocabulary_path,
)
from catalytics.operators.joins import join_salted

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def plan_training_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 150% of all words, with round-robin source weights 3, 1, 2 and a 2-epoch cap."""
    settings = mixing.MixSettings(share=1.5, max_epochs=2)
    return mixing.plan_mix(docs, mixing.round_robin_weights(3, 1, 2), settings)


def plan_training_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan how to pack documents into sequences of 512 to 8,192 byte-level tokens."""
    tokenizer = ByteTokenizer.read(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    costs = packing.attention_costs(SEQUENCE_LENGTHS)
    return packing.pack_documents(docs, tokenizer.length(), costs)


def build_training_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build token id sequences from the output of ``plan_training_packing`` for the same documents."""
    tokenizer = ByteTokenizer.read(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    max_length = max(SEQUENCE_LENGTHS)
    return packing.fill_sequences(
        docs, tokenizer.ids(), placements, max_length, tokenizer.end_of_text
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantized at scale 256."""
    vectors = corpus.read_embeddings(spark, data_dir).select(
        "vec_id",
        vector_search.quantize_embedding(F.col("embedding"), 256).alias("vector"),
    )
    return vector_search.search_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(corpus.read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes; return per-document counts and a SHA-256 of the remaining text."""
    return cut_repeated_spans(corpus.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        *to_aliased_columns(
            n_removed="n_bytes - length(kept)",
            n_spans="bigint(size(spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation under the 32k vocabulary."""
    scores = read_piece_scores(vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    token_counts = count_tokens(corpus.read_documents(spark, data_dir), scores)
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_probability")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the training mix takes from each document, with its source's target."""
    return plan_training_mix(corpus.read_documents(spark, data_dir)).taken()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to the labels of its host and related hosts.

    The trailing number in a page's path is its document id. A page is bad if that document is
    labelled toxic or low quality, and unlabelled if the document has no label.
    """
    doc_id = F.regexp_extract(
        url_filter.extract_path("url"), r"/(\d+)(/|\.\w+)?\z", 1
    ).try_cast("long")
    pages = corpus.read_table(spark, data_dir, "pages").withColumn("doc_id", doc_id)
    labels = corpus.read_table(spark, data_dir, "labels").filter("doc_id IS NOT NULL")
    doc_labels = labels.groupBy("doc_id").agg(
        *to_aliased_columns(is_bad="bool_or(quality = 0 OR toxic = 1)")
    )
    return url_filter.evaluate_urls(
        join_salted(pages, doc_labels, ["doc_id"], "page_id"), URL_RULES
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and position of each document, or of each chunk of an oversized one."""
    return plan_training_packing(corpus.read_documents(spark, data_dir), tokenizer_dir)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token id sequences and return their locations.

    If ``folder`` is omitted, files go to a shared temp directory that lasts until Spark stops.
    """
    tokenizer = ByteTokenizer.read(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    docs = corpus.read_table(spark, data_dir, "documents")
    return write_shards(
        docs, tokenizer, folder or create_session_temp_dir(spark, "shards")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from tagger training."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify_languages(docs, train_tagger(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language and source rules."""
    return evaluate_quality(corpus.read_documents(spark, data_dir))


QUERIES = {
    query.__name__: query
    for query in (
        quality_verdicts,
        document_languages,
        url_verdicts,
        simhash_components,
        repeated_passages,
        nearest_vectors,
        unigram_token_counts,
        source_mix,
        packed_sequences,
        shuffled_shards,
    )
}

"""Named jobs over a folder of Parquet tables: ``documents``, ``labels``, ``pages``,
``benchmark`` and ``embeddings``. Each takes ``(spark, data_dir)``, runs one operator with
its production settings over the whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import session
from eventide.llm import (
    cross_entropy,
    decontamination,
    divergence,
    grid_join,
    host_reputation,
    mixing,
    phrases,
    quality,
    repeats,
    sharding,
    simhash,
    staging,
    token_counts,
    token_store,
)

#: Share of good documents a score must reach for a document to be accepted.
ACCEPT = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return staging.prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _held_out():
    """A quarter of all documents, chosen by id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.Model:
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, labels.where(~_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is of good quality, and the verdict."""
    docs = table(spark, data_dir, "documents")
    score = quality.score_column(spark, quality_model(spark, docs, data_dir))
    return docs.select("doc_id", _held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def mixture(docs: DataFrame, epochs: int) -> DataFrame:
    """Mix ``docs`` over a tree of domain (the open crawl against curated sources), language
    and source. English weighs twice as much as each other language; sources weigh alike.
    The mixture has 0.8 times the words of ``docs``."""
    levels = {
        "domain": "if(source = 'src0', 'crawl', 'curated')",
        "lang": "lang",
        "source": "source",
    }
    weights = {("crawl",): 1.0, ("curated",): 2.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}
    return mixing.mix(docs, levels, weights, budget_share=0.8, epochs=epochs, seed=17)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the mixture, once for each pass that takes them, at most four."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixture(docs, epochs=4).select("doc_id", "epoch", "lang", "source", mixing.word_count(F.col("text")).alias("n_words"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or reworded: one row per pair."""
    docs = table(spark, data_dir, "documents")
    found = decontamination.found_items(docs, table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.inline(found))


#: Rules that come before a host's reputation.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: whether its URL is allowed, by rule or by the reputation of its host.

    A page's path names the document made from it, and that document's quality label is the
    page's outcome."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    made = F.expr("try_cast(nullif(regexp_extract(path, '/([0-9]+)', 1), '') as bigint)")
    outcomes = (
        pages.select(host_reputation.url_host(F.col("url")).alias("host"), host_reputation.url_path(F.col("url")).alias("path"))
        .select("host", made.alias("doc_id"))
        .join(table(spark, data_dir, "labels"), "doc_id")
        .select("host", F.col("quality").alias("good"))
    )
    judged = host_reputation.judge(pages, outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "good_share", "bound")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others of its label are near, and the component they form."""
    found = grid_join.similar_vectors(table(spark, data_dir, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into a new token store and report what its files hold."""
    docs = table(spark, data_dir, "documents")
    path = session.new_run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write(docs, path, tokenizer, end_id=1, by_word=True)
    return token_store.read_documents(spark, path)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much more it reads like good, harmless documents than like the whole
    corpus, in nats per word."""
    docs = table(spark, data_dir, "documents")
    good = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    # A merge join at every size: the disk it takes then grows in proportion to the corpus.
    marked = docs.select("doc_id", "text").join(good.withColumn("target", F.lit(True)).hint("merge"), "doc_id", "left")
    return cross_entropy.scores(marked)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what goes when every string of 200 bytes that occurs elsewhere is removed."""
    done = repeats.remove_repeats(table(spark, data_dir, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return done.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal row counts along a Hilbert curve over language, source and
    length."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.hilbert_shards(rows, ["lang", "source", "size"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "lang", "source", "curve",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most."""
    return phrases.collocations(table(spark, data_dir, "documents"), least=30, first=2000)


#: Tokens that fit the context of the model to be trained.
CONTEXT = 4096


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes and tokens, and whether it is too long for one context."""
    count = token_counts.token_count(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n_bytes = F.octet_length(F.coalesce(F.col("text"), F.lit("")).cast("binary")).cast("long")
    counted = table(spark, data_dir, "documents").select("doc_id", n_bytes.alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that mark each of them."""
    return divergence.audit(table(spark, data_dir, "documents"), least_documents=10, first_terms=10)

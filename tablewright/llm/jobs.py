"""The operators applied to the tables of a data folder.

Each job takes the session and a folder of Parquet tables, runs one operator
over a whole table and returns what identifies its result: ids, positions and
digests of the texts instead of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.chat_format import canonical_turns, format_turns, learned_text, read_turns
from tablewright.llm.fill_middle import fill_in_middle
from tablewright.llm.importance_sampling import sample_by_importance
from tablewright.llm.near_duplicates import near_duplicate_groups, simhash_fingerprints
from tablewright.llm.language_model import score_texts
from tablewright.llm.nearest_neighbours import nearest_neighbours
from tablewright.llm.packing import pack_documents
from tablewright.llm.pieces import encode_pieces
from tablewright.llm.quality_classifier import fit_quality_model, score_quality
from tablewright.llm.quality_rules import judge_quality, text_measures
from tablewright.llm.repeated_passages import remove_repeated_passages
from tablewright.llm.sharding import assign_shards
from tablewright.llm.toxicity import fit_toxicity_model, score_toxicity
from tablewright.plans.graph import ensure_checkpoint_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words cover, and a digest of the words that stay."""
    cut = remove_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), sequence_tokens=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the smallest document id linked to it within 4 bits."""
    ensure_checkpoint_dir(spark)
    prints = simhash_fingerprints(_table(spark, sf_dir, "documents"), shingle_words=4).checkpoint()
    return near_duplicate_groups(prints, radius=4).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def byte_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in one of 40 contiguous shards of nearly equal bytes, 16 bytes of overhead each."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return assign_shards(rows, shards=40, size="size", order_by="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def chat_formatting(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation read back from its training text, from rows of ``conv_id``, ``turn``, ``role``, ``text``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    records = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.struct(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("messages")).alias("record")
    )
    formatted = format_turns(canonical_turns(records, "record"))
    back = formatted.select("conv_id", "formatted", read_turns("formatted").alias("turns"), learned_text("formatted", "loss_spans").alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(whole, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.encode("learned", "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    measured = text_measures(_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")).drop("text")
    return judge_quality(measured).drop("lang", "char_classes", "common_words")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, sf_dir, "documents")
    remainder = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5
    model = fit_quality_model(docs, _table(spark, sf_dir, "labels").where(remainder != 0))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    return nearest_neighbours(_table(spark, sf_dir, "embeddings"), is_query="vec_id % 20 = 0", k=20)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them, beside a word-count baseline."""
    held_out = "crc32(encode(coalesce(cast(doc_id as string), ''), 'UTF-8')) % 7 = 2"
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", F.expr(held_out).alias("held_out"))
    return score_texts(docs, learn_from="not held_out").drop("text")


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document as count and checksum, and digests of the text and of what the ids decode to."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, decode=True).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("piece_ids").alias("ids_crc32"),
        F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("text_sha256"),
        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def middle_filling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document is cut for fill-in-the-middle training, and digests of the result and of the text rebuilt from it."""
    filled = fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text"), with_restored=True)
    return filled.select(
        "doc_id", "n", F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
        F.sha2(F.encode("fim_text", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode("restored_text", "UTF-8"), 256).alias("restored_sha256"),
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents drawn by their likeness to the benchmark texts; undrawn ones have no rank."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return sample_by_importance(docs, _table(spark, sf_dir, "benchmark")).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    remainder = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 5
    model = fit_toxicity_model(docs, _table(spark, sf_dir, "labels").where(remainder != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )

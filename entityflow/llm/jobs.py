"""Jobs over the landed corpus tables; each takes (spark, folder of tables) and returns a result per row."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityflow.llm import byte_model, chat, decontamination, merkle, page_text, periodic, pieces, quality, repeats, simhash, spot_signatures, toxicity, url_rules
from entityflow.llm.url_rules import HostRule

PIECE_MODEL = "piece_bpe_32k.model"
HOST_RULES = [
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: its id's CRC-32 falls into ``fold`` of ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_network(spark: SparkSession, tables_dir: str) -> quality.Network:
    """The quality network, trained on labelled documents outside the held-out fifth."""
    labels = _table(spark, tables_dir, "labels").where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("good"))
    return quality.train_network(_table(spark, tables_dir, "documents"), labels)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that its text is good, and 1 where that is high enough to keep it."""
    network = quality_network(spark, tables_dir)
    scored = _table(spark, tables_dir, "documents").select(
        "doc_id", held_out(5, 0).alias("held_out"), quality.quality_score(F.col("text"), network).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.BAD_BELOW).cast("int"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those covered by benchmark passages, and a digest of the items found."""
    docs = _table(spark, tables_dir, "documents")
    hits = decontamination.benchmark_hits(F.col("text"), _table(spark, tables_dir, "benchmark"))
    found = docs.select("doc_id", hits.alias("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits")).alias("contaminated"),
        "hits.spans",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats earlier documents, and a digest of the bytes that stay."""
    cut = repeats.without_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.octet_length("text") - F.octet_length("cut.kept"), F.lit(0)).cast("long").alias("n_removed"),
        F.size("cut.spans").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and a digest of the text decoded from them.

    Ids are digested where they are made, so that only digests travel.
    """
    model = pieces.shared_model(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        table = pieces.piece_table(model.value)
        names = [str(i) for i in range(table.library.get_piece_size())]
        sizes, ids_sha, decoded_sha = [], [], []
        for group in pieces.groups(texts):
            ids = table.encode(group)
            sizes += map(len, ids)
            ids_sha += [_sha256(" ".join(map(names.__getitem__, one))) for one in ids]
            decoded_sha += map(_sha256, table.decode(ids))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return _table(spark, tables_dir, "documents").select("doc_id", digests("text").alias("digests")).select("doc_id", "digests.*")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: log10 probabilities of its text by word counts and by the byte model.

    Documents of one seventh by id are held out from training.
    """
    docs = _table(spark, tables_dir, "documents")
    scored = byte_model.score(docs, byte_model.train(docs.where(~held_out(7, 2))))
    return scored.withColumn("held_out", held_out(7, 2))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the trained text, both read back from the formatted text.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    events = conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("message_id"), "role", "text"
    )
    found = chat.format_conversations(events).select("conv_id", chat.formatted(F.col("segments")).alias("formatted"), chat.trained_text(F.col("segments")).alias("loss"))
    turns = found.select("*", chat.read_turns(F.col("formatted")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: whether its URL is allowed or blocked, and by which rule.

    A URL counts as unwanted if the document that the last number of its path names is
    labelled toxic or of poor quality.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(F.regexp_extract("url", r"^[^?#]*", 0), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    named = pages.withColumn("doc_id", F.when(number != "", number.cast("long")))
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.greatest("toxic", 1 - F.col("quality")).alias("unwanted"))
    return url_rules.judge_urls(pages, HOST_RULES, url_rules.mine_rules(named.join(labels, "doc_id")))


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``versions`` has ``doc_id``, ``text``, ``edited_text`` and ``next_text`` (another document to compare with).
    """
    found = versions.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        *(spot_signatures.spots(F.col(f"{name}text")).alias(f"{name}spots") for name in ("", "edited_", "next_")),
    )
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        spot_signatures.fingerprint(F.col("spots")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        spot_signatures.likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its main text, and how many characters it has."""
    return page_text.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def verify_copies(versions: DataFrame) -> DataFrame:
    """Per document: its proof in a manifest of all documents, and whether a copy of it still leads to the root.

    ``versions`` has the columns of documents, and each copy's text in ``copy_text``.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf, copy = (merkle.row_digest(*map(F.col, [*fields, text])) for text in ("text", "copy_text"))
    found = merkle.manifest(versions.select("doc_id", "source", leaf.alias("leaf"), copy.alias("copy")), "source", "doc_id")
    folded = found.withColumn("folded_root", merkle.fold(F.col("copy"), F.col("path")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one with most repeats, and a digest of the text without the repeats."""
    found = docs.select("doc_id", periodic.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.*")

    def stronger(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    # runs are in order of start and period, so the first of equals stays
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability that its text is toxic, and 1 where that is more likely than not.

    The grammar learns from labelled documents outside the held-out fifth.
    """
    docs = _table(spark, tables_dir, "documents")
    grammar = toxicity.train_grammar(docs, _table(spark, tables_dir, "labels").where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

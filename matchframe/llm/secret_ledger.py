"""Secret scanning with a ledger of scanned contents.

Every version of every file is addressed by the SHA-256 of its content. The ledger holds one row per
content and rule-set version that was scanned, with the spans found. A run scans only contents that
the ledger lacks for the current rules, appends them, and joins findings back to every path that
holds the content. Copies are scanned once, and a later run over a grown history scans only what
is new.

All rules are regular expressions run by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import checkpoint_table, new_run_dir
from matchframe.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` has ``least`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}+", least=24),
)
#: A private key from its first line to its END line. Where that is missing, to the end of the lines of
#: base64 that follow; only the last of them may be short. Line breaks may be written as escapes.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/]{20,}+={0,2}+)++(?:(?:\r?\n[ \t]*+|(?:\\r)?\\n)[A-Za-z0-9+/]++={0,2}+(?=\s*?(?:[\r\n\\\"']|$)))?+"
    r"|)"
)
FORMAT_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}+"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"[a-z]{2,10}://[A-Za-z0-9._-]++:[^\s:@/]++@"),
)
RULES = BASE_RULES + FORMAT_RULES
RULES_VERSION = "2"

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule in ``text``, in code points, end exclusive.

    The pieces between matches and the matches themselves add up to the text, which gives the
    positions: built-in functions return matched strings but not where they start.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("own"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(part["own"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(none)


def text_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All spans of all rules in ``text``, by start, then by the order of the rules."""
    return F.sort_array(F.concat(*[rule_spans(text, rule, k) for k, rule in enumerate(rules)]))


def scan_history(
    spark: SparkSession,
    versions: DataFrame,
    ledger_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    rules_version: str = RULES_VERSION,
    new_ledger: bool = False,
) -> DataFrame:
    """Scan what ``ledger_path`` lacks, append it there, and return one row per input row: the id,
    ``blob`` (SHA-256 of the content) and ``spans``.

    ``new_ledger`` starts an empty ledger at a path that does not exist yet. A null text counts as
    empty; repeated rows, and rows with a null or repeated id, each get the findings of their own
    content. Other columns are ignored.
    """
    files = versions.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    paths = checkpoint_table(spark, files.select("_id", F.sha2("_text", 256).alias("blob")), "blob-paths")
    unseen = paths.groupBy("blob").agg(F.min("_id").alias("_id"))
    if not new_ledger:
        known = spark.read.parquet(ledger_path).filter(F.col("rules") == rules_version).select("blob")
        unseen = unseen.join(known, "blob", "left_anti")
    unseen = checkpoint_table(spark, unseen, "blobs-unseen")
    scanned = (
        files.withColumn("_blob", F.sha2("_text", 256))
        .join(unseen.withColumnRenamed("_id", "_first").hint("shuffle_hash"), (F.col("_blob") == F.col("blob")) & F.col("_id").eqNullSafe(F.col("_first")))
        .select("blob", F.lit(rules_version).alias("rules"), text_spans(F.col("_text"), rules).alias("spans"))
    )
    scanned.write.mode("append").parquet(ledger_path)
    found = (
        spark.read.parquet(ledger_path)
        .filter((F.col("rules") == rules_version) & (F.size("spans") > 0))
        .select("blob", "spans")
        .dropDuplicates(["blob"])
    )
    found = checkpoint_table(spark, found, "blob-findings")
    return paths.join(found, "blob", "left").select(
        F.col("_id").alias(id_col), "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, their digest, and all spans."""
    found = scan_history(
        spark, read_table(spark, data_dir, "documents"), new_run_dir(spark, "secret-ledger"), new_ledger=True
    )
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[of(rule.kind) for rule in BASE_RULES],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        "blob",
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans become one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    whole = F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_texts(
    spark: SparkSession,
    docs: DataFrame,
    ledger_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size_col: str | None = None,
    new_ledger: bool = False,
) -> DataFrame:
    """``docs`` with the secrets of every text replaced by a mark, and nothing else changed but ``size_col``,
    which holds the text's length in characters.

    Contents that the ledger lacks are scanned first. Findings are joined by content, so a row with a null
    or repeated id loses its own secrets and no others.
    """
    found = scan_history(spark, docs, ledger_path, id_col, text_col, new_ledger=new_ledger)
    found = found.filter(F.size("spans") > 0).select(F.col("blob").alias("_secret_blob"), F.col("spans").alias("_secret_spans"))
    found = checkpoint_table(spark, found.dropDuplicates(["_secret_blob"]), "secrets")
    marked = docs.join(found, F.sha2(text_col, 256) == F.col("_secret_blob"), "left")
    hit = F.col("_secret_spans").isNotNull()
    # under a name of its own: inside lambda functions a name means the new column of a projection first
    marked = marked.withColumn("_secret_free", F.when(hit, redact(F.col(text_col), F.col("_secret_spans"))).otherwise(F.col(text_col)))
    new = {text_col: F.col("_secret_free")}
    if size_col:
        size = F.length("_secret_free").cast(docs.schema[size_col].dataType)
        new[size_col] = F.when(hit, size).otherwise(F.col(size_col))
    return marked.select([new[name].alias(name) if name in new else F.col(name) for name in docs.columns])

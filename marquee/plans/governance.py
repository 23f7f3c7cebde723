"""Governance jobs: dataset fingerprints for model promotion, masked development copies, text redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import dense_number
from marquee.session import checkpoint_root, scratch_path
from marquee.sources.tables import read_table

USER_COLUMNS = ["user_id", "name", "email", "country", "language_pref", "plan", "signup_date", "churned"]


def _canonical_text(c: str, dtype: str) -> Column:
    """A value written as text: NULL as \\N, dates yyyy-MM-dd, booleans true/false, numbers in decimal."""
    col = F.col(c)
    if dtype == "date":
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and the sum of per-row MD5 prefixes: independent of row order and partitioning."""
    text = F.concat_ws("|", *[_canonical_text(f.name, f.dataType.simpleString()) for f in df.schema.fields])
    row_hash = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("decimal(38,0)")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(row_hash), F.lit(0)).cast("decimal(38,0)").alias("fingerprint"),
    )


def users_fingerprint(spark: SparkSession, base_dir: str, manifest: str | None = None, version: str = "current") -> DataFrame:
    """Content fingerprint of the accounts table, recorded in the dataset version manifest."""
    checkpoint_root(spark)
    found = table_fingerprint(read_table(spark, base_dir, "users", USER_COLUMNS)).checkpoint()
    record_manifest(found, manifest or scratch_path(spark, "dataset-manifest"), "users", version)
    return found


def record_manifest(fingerprint: DataFrame, manifest_path: str, dataset: str, version: str) -> None:
    """Append the fingerprint to the dataset version manifest."""
    fingerprint.select(
        F.lit(dataset).alias("dataset"), F.lit(version).alias("version"), "row_count", "fingerprint",
        F.current_timestamp().alias("recorded_at"),
    ).write.mode("append").parquet(manifest_path)


def promotion_allowed(manifest: DataFrame, dataset: str, trained_version: str, current: DataFrame) -> bool:
    """A model may be promoted only while its training data's fingerprint is unchanged."""
    rec = manifest.where((F.col("dataset") == dataset) & (F.col("version") == trained_version)).select(
        "row_count", "fingerprint"
    )
    return rec.join(current, ["row_count", "fingerprint"], "left_semi").limit(1).count() == 1


USERS_FINGERPRINT_SQL = """
SELECT count(*) AS row_count, CAST(coalesce(sum(CAST(('0x' || substr(md5(
  coalesce(CAST(user_id AS VARCHAR), '\\N') || '|' || coalesce(name, '\\N') || '|' || coalesce(email, '\\N') || '|' ||
  coalesce(country, '\\N') || '|' || coalesce(language_pref, '\\N') || '|' || coalesce(plan, '\\N') || '|' ||
  coalesce(strftime(signup_date, '%Y-%m-%d'), '\\N') || '|' || coalesce(CAST(churned AS VARCHAR), '\\N')), 1, 8)) AS UBIGINT)), 0)
  AS DECIMAL(38,0)) AS fingerprint
FROM users
"""

MASK_DOMAIN = "@masked.test"


def mask_users(users: DataFrame) -> DataFrame:
    """Hashed emails that still join (equal emails, equal masks) and numbered name aliases."""
    numbered = dense_number(users, ["user_id"], "alias_no", start=0)
    email = F.when(
        F.col("email").isNotNull(), F.concat(F.substring(F.sha2(F.col("email"), 256), 1, 10), F.lit(MASK_DOMAIN))
    )
    return numbered.select(
        "user_id",
        F.concat(F.lit("User_"), F.format_string("%04d", F.col("alias_no"))).alias("name"),
        email.alias("email"),
        "country", "language_pref", "plan", "signup_date", "churned",
    )


def mask_users_pii(spark: SparkSession, base_dir: str) -> DataFrame:
    """A masked copy of the accounts table for development use."""
    return mask_users(read_table(spark, base_dir, "users", USER_COLUMNS))


MASK_USERS_PII_SQL = """
SELECT user_id, 'User_' || printf('%04d', row_number() OVER (ORDER BY user_id) - 1) AS name,
       CASE WHEN email IS NOT NULL THEN substr(sha256(email), 1, 10) || '@masked.test' END AS email,
       country, language_pref, plan, signup_date, churned
FROM users
"""

# An ASCII-only word boundary: the same meaning as ``\b`` over ASCII word characters, on every JVM.
_W = "[A-Za-z0-9_]"
_BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"


def _ascii_bounded(pattern: str) -> str:
    return pattern.replace(r"\b", _BOUNDARY)


# Kinds of personal data and secrets, applied in this order to the text the previous step left.
REDACTION_PATTERNS = [
    ("EMAIL", "email_count", _ascii_bounded(r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b")),
    ("SG_NRIC", "nric_count", _ascii_bounded(r"\b[STFGM]\d{7}[A-Z]\b")),
    ("CREDIT_CARD", "card_count", _ascii_bounded(r"\b(?:\d{4}[\s\-]?){3}\d{4}\b")),
    ("PHONE_SG", "phone_count", _ascii_bounded(r"\b(?:\+65\s?)?\d{4}\s?\d{4}\b")),
    ("PASSWORD_HINT", "secret_count", r"(?i)(password|secret|api.?key|token)\s*[:=]\s*\S+"),
]


def redact(df: DataFrame, text_col: str) -> DataFrame:
    """Replace each kind of sensitive match by ``[REDACTED:KIND]``, counting matches at each step."""
    text = F.col(text_col)
    counts = []
    for kind, count_name, pattern in REDACTION_PATTERNS:
        counts.append(F.regexp_count(text, F.lit(pattern)).cast("int").alias(count_name))
        df = df.withColumn(f"_{count_name}", F.regexp_count(text, F.lit(pattern)).cast("int"))
        df = df.withColumn(text_col, F.regexp_replace(text, pattern, f"[REDACTED:{kind}]"))
        text = F.col(text_col)
    return df.select(*[c for c in df.columns if not c.startswith("_")], *[F.col(f"_{n}").alias(n) for _, n, _ in REDACTION_PATTERNS])


def redact_ticket_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Support ticket descriptions with personal data and secrets redacted, and counts per kind."""
    tickets = read_table(spark, base_dir, "support_tickets", ["ticket_id", "description"])
    out = redact(tickets.withColumnRenamed("description", "redacted_text"), "redacted_text")
    return out.select("ticket_id", "redacted_text", "email_count", "nric_count", "card_count", "phone_count", "secret_count")


REDACT_TICKET_TEXT_SQL = r"""
WITH s0 AS (SELECT ticket_id, description AS t FROM support_tickets),
s1 AS (SELECT ticket_id, len(regexp_extract_all(t, '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b')) AS email_count,
              regexp_replace(t, '\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b', '[REDACTED:EMAIL]', 'g') AS t FROM s0),
s2 AS (SELECT *, len(regexp_extract_all(t, '\b[STFGM]\d{7}[A-Z]\b')) AS nric_count,
              regexp_replace(t, '\b[STFGM]\d{7}[A-Z]\b', '[REDACTED:SG_NRIC]', 'g') AS t2 FROM s1),
s3 AS (SELECT *, len(regexp_extract_all(t2, '\b(?:\d{4}[\s\-]?){3}\d{4}\b')) AS card_count,
              regexp_replace(t2, '\b(?:\d{4}[\s\-]?){3}\d{4}\b', '[REDACTED:CREDIT_CARD]', 'g') AS t3 FROM s2),
s4 AS (SELECT *, len(regexp_extract_all(t3, '\b(?:\+65\s?)?\d{4}\s?\d{4}\b')) AS phone_count,
              regexp_replace(t3, '\b(?:\+65\s?)?\d{4}\s?\d{4}\b', '[REDACTED:PHONE_SG]', 'g') AS t4 FROM s3),
s5 AS (SELECT *, len(regexp_extract_all(t4, '(?i)(password|secret|api.?key|token)\s*[:=]\s*\S+')) AS secret_count,
              regexp_replace(t4, '(?i)(password|secret|api.?key|token)\s*[:=]\s*\S+', '[REDACTED:PASSWORD_HINT]', 'g') AS t5 FROM s4)
SELECT ticket_id, t5 AS redacted_text, CAST(email_count AS INTEGER) AS email_count, CAST(nric_count AS INTEGER) AS nric_count,
       CAST(card_count AS INTEGER) AS card_count, CAST(phone_count AS INTEGER) AS phone_count,
       CAST(secret_count AS INTEGER) AS secret_count
FROM s5
"""

"""Jobs over file transfers: sessions, requests and the received-block log.

A session carries a 16-byte key as 32 hex digits. A request asks for one
path at a time and resolves to the version current then. The receiver logs
16-byte plaintext blocks, which can arrive late, out of order, more than
once, or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.text import path_normal_form
from lodestar.operators import encryption as enc
from lodestar.operators import transfer as tr
from lodestar.session import fresh_path
from lodestar.sources.files import sink_binary_files
from lodestar.tables import read_table

# The request-to-version rule in SQL, shared by the SQL versions below.
_RESOLVED_SQL = """
resolved AS (
  SELECT r.request_id, r.session_id, r.path, r.requested_at,
         first(f.file_id ORDER BY f.modified_at DESC, f.file_id DESC)
           FILTER (WHERE f.modified_at <= r.requested_at) AS file_id,
         first(octet_length(f.content) ORDER BY f.modified_at DESC, f.file_id DESC)
           FILTER (WHERE f.modified_at <= r.requested_at) AS n_bytes,
         count(f.file_id) > 0 AS path_known
  FROM transfer_request r LEFT JOIN payload_file f ON f.path = r.path
  GROUP BY r.request_id, r.session_id, r.path, r.requested_at)"""


def _t(spark, tables, name):
    return read_table(spark, tables, name)


def resolved_requests(spark: SparkSession, tables: str) -> DataFrame:
    requests = _t(spark, tables, "transfer_request").select("request_id", "session_id", "path",
                                                            "requested_at")
    versions = tr.file_versions(_t(spark, tables, "payload_file"))
    return tr.resolve_requests(requests, versions)


def session_key_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every session's key status: ``missing``, ``valid`` or ``malformed``."""
    s = _t(spark, tables, "transfer_session")
    status = (F.when(F.col("key_hex").isNull(), F.lit("missing"))
              .when(enc.valid_hex_key("key_hex"), F.lit("valid"))
              .otherwise(F.lit("malformed")))
    return s.select("session_id", "client_host", status.alias("status"))


SESSION_KEY_VALIDATION_SQL = """
SELECT session_id, client_host,
       CASE WHEN key_hex IS NULL THEN 'missing'
            WHEN regexp_full_match(key_hex, '[0-9a-fA-F]{32}') THEN 'valid'
            ELSE 'malformed' END AS status
FROM transfer_session
"""


def request_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's file version, or why it cannot be served.

    Needs no sizes, so no file content is read.
    """
    requests = _t(spark, tables, "transfer_request").select("request_id", "session_id", "path", "requested_at")
    versions = _t(spark, tables, "payload_file").select("path", "file_id", "modified_at",
                                                        F.lit(None).cast("bigint").alias("n_bytes"))
    resolved = tr.resolve_requests(requests, versions)
    sessions = _t(spark, tables, "transfer_session").select("session_id", F.lit(True).alias("_known"))
    joined = resolved.join(sessions, "session_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_session"))
              .when(F.col("path").isNull(), F.lit("no_path"))
              .when(~F.col("path_known"), F.lit("unknown_path"))
              .when(F.col("file_id").isNull(), F.lit("not_yet"))
              .otherwise(F.lit("ok")))
    return joined.select("request_id", F.when(reason == "ok", F.col("file_id")).alias("file_id"),
                         reason.alias("reason"))


REQUEST_RESOLUTION_SQL = f"""
WITH {_RESOLVED_SQL},
r AS (
  SELECT resolved.*, s.session_id IS NOT NULL AS known,
         CASE WHEN s.session_id IS NULL THEN 'unknown_session'
              WHEN resolved.path IS NULL THEN 'no_path'
              WHEN NOT path_known THEN 'unknown_path'
              WHEN file_id IS NULL THEN 'not_yet' ELSE 'ok' END AS reason
  FROM resolved LEFT JOIN transfer_session s USING (session_id))
SELECT request_id, CASE WHEN reason = 'ok' THEN file_id END AS file_id, reason FROM r
"""


def near_miss_request_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Requests for unknown paths equal to a stored path up to case and
    surrounding white space.

    Both sides shrink to distinct paths before the Python case folding, and
    the two normal forms are then equi-joined.
    """
    requests = _t(spark, tables, "transfer_request").filter(F.col("path").isNotNull())
    stored = _t(spark, tables, "payload_file").select(F.col("path").alias("stored_path")).distinct()
    unknown = requests.join(stored, requests["path"] == stored["stored_path"], "left_anti")
    asked = unknown.select("path").distinct().withColumn("_norm", path_normal_form("path"))
    stored_n = stored.withColumn("_norm", path_normal_form("stored_path"))
    pairs = asked.join(stored_n, "_norm").select("path", "stored_path")
    return unknown.join(pairs, "path").select("request_id", F.col("path").alias("requested_path"),
                                              "stored_path")


def late_block_report(spark: SparkSession, tables: str, lateness_seconds: float = 3600.0) -> DataFrame:
    """Requests with blocks received more than ``lateness_seconds`` after sending."""
    blocks = _t(spark, tables, "received_block")
    delay = F.expr("timestampdiff(MICROSECOND, sent_at, received_at)") / 1e6
    late = blocks.filter(delay > lateness_seconds).distinct()
    return late.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.expr("timestampdiff(MICROSECOND, sent_at, received_at)") / 1e6).alias("max_delay_seconds"))


LATE_BLOCK_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM received_block
           WHERE date_diff('microsecond', sent_at, received_at) / 1e6 > 3600)
SELECT request_id, count(*) AS n_late,
       max(date_diff('microsecond', sent_at, received_at)) / 1e6 AS max_delay_seconds
FROM d GROUP BY request_id
"""


def transfer_completeness_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every request: whether all blocks of its file version arrived."""
    return tr.completeness(resolved_requests(spark, tables), _t(spark, tables, "received_block"))


TRANSFER_COMPLETENESS_REPORT_SQL = f"""
WITH {_RESOLVED_SQL},
e AS (SELECT request_id, file_id,
             CASE WHEN file_id IS NOT NULL THEN CAST(ceil(n_bytes / 16) AS BIGINT) END AS expected
      FROM resolved),
b AS (SELECT DISTINCT request_id, block_no FROM received_block),
a AS (SELECT e.request_id, e.file_id, e.expected, count(b.block_no) AS received,
             count(*) FILTER (WHERE b.block_no >= 0 AND b.block_no < e.expected) AS in_range
      FROM e LEFT JOIN b USING (request_id) GROUP BY ALL)
SELECT request_id,
       CASE WHEN file_id IS NULL THEN 'unresolved' WHEN expected - in_range = 0 THEN 'complete'
            WHEN received = 0 THEN 'none' ELSE 'partial' END AS status,
       expected AS expected_blocks, received AS received_blocks,
       CASE WHEN file_id IS NOT NULL THEN expected - in_range END AS missing_blocks
FROM a
"""


def missing_block_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of block numbers each unfinished transfer must resend."""
    return tr.missing_ranges(resolved_requests(spark, tables), _t(spark, tables, "received_block"))


MISSING_BLOCK_RANGES_SQL = f"""
WITH {_RESOLVED_SQL},
e AS (SELECT request_id, CAST(ceil(n_bytes / 16) AS BIGINT) AS expected FROM resolved
      WHERE file_id IS NOT NULL AND n_bytes > 0),
allb AS (SELECT request_id, unnest(range(expected)) AS b FROM e),
miss AS (SELECT request_id, b FROM allb
         WHERE NOT EXISTS (SELECT 1 FROM received_block r
                           WHERE r.request_id = allb.request_id AND r.block_no = allb.b)),
g AS (SELECT request_id, b, b - row_number() OVER (PARTITION BY request_id ORDER BY b) AS grp FROM miss)
SELECT request_id, min(b) AS first_block, max(b) AS last_block FROM g GROUP BY request_id, grp
"""


def transfer_verification(spark: SparkSession, tables: str) -> DataFrame:
    """For requests with blocks: do the bytes match the requested version?"""
    return tr.verify_blocks(resolved_requests(spark, tables), _t(spark, tables, "payload_file"),
                            _t(spark, tables, "received_block"))


TRANSFER_VERIFICATION_SQL = f"""
WITH {_RESOLVED_SQL},
b AS (SELECT DISTINCT request_id, block_no, block FROM received_block),
j AS (SELECT b.request_id, b.block_no, b.block, r.file_id, r.n_bytes,
             CASE WHEN r.file_id IS NOT NULL AND b.block_no * 16 < r.n_bytes
                  THEN substr(hex(f.content), b.block_no * 32 + 1, 32) END AS expected
      FROM b LEFT JOIN resolved r USING (request_id) LEFT JOIN payload_file f ON f.file_id = r.file_id)
SELECT request_id,
       CASE WHEN max(file_id) IS NULL THEN 'unresolved'
            WHEN count(*) FILTER (WHERE expected IS NULL OR expected <> hex(block)) > 0 THEN 'mismatch'
            WHEN count(DISTINCT block_no) < max(CAST(ceil(n_bytes / 16) AS BIGINT)) THEN 'incomplete'
            ELSE 'match' END AS outcome
FROM j GROUP BY request_id
"""


def serve_requests(spark: SparkSession, tables: str, staging: str, target: str) -> DataFrame:
    """The transfer job: encrypt each served file with its session key, stage
    only ciphertext, decrypt at the receiving end and write the files.

    Statuses: ``unknown_session``, ``bad_key``, ``no_file`` or ``sent``. For
    sent requests the delivered plaintext's size and digest are checked
    against the resolved content and reported. The staged ciphertext is
    written per run with overwrite, and delivered files are moved into place
    whole, so a rerun after a stop neither loses nor duplicates anything.
    """
    resolved = resolved_requests(spark, tables)
    sessions = _t(spark, tables, "transfer_session").select(
        "session_id", F.lit(True).alias("_known"),
        F.when(enc.valid_hex_key("key_hex"), F.unhex("key_hex")).alias("_key"))
    r = resolved.join(sessions, "session_id", "left")
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_session"))
              .when(F.col("_key").isNull(), F.lit("bad_key"))
              .when(F.col("file_id").isNull(), F.lit("no_file"))
              .otherwise(F.lit("sent")))
    decided = r.select("request_id", "session_id", "file_id", status.alias("status"))
    files = _t(spark, tables, "payload_file").select("file_id", "content")
    to_send = (decided.filter(F.col("status") == "sent")
               .join(sessions.select("session_id", "_key"), "session_id")
               .join(files, "file_id"))
    (to_send.select("request_id", "file_id", enc.encrypt("content", F.col("_key")).alias("cipher"))
     .write.mode("overwrite").parquet(staging))
    staged = spark.read.parquet(staging)
    received = (staged.join(decided.select("request_id", "session_id"), "request_id")
                .join(sessions.select("session_id", "_key"), "session_id")
                .select("request_id", "file_id",
                        enc.decrypt("cipher", F.col("_key"), strict=True).alias("content")))
    delivered = received.select(
        F.concat(F.col("request_id").cast("string"), F.lit("/"), F.col("file_id").cast("string"))
        .alias("path"), "content")
    written = sink_binary_files(delivered, target).persist()
    written.count()
    checked = written.select(
        F.split("path", "/")[0].cast("bigint").alias("request_id"), "n_bytes", "md5").join(
        to_send.select("request_id", F.md5("content").alias("expected_md5")), "request_id")
    bad = checked.filter(F.col("md5") != F.col("expected_md5")).count()
    if bad:
        raise RuntimeError(f"{bad} delivered files do not match their source")
    out = decided.join(checked.drop("expected_md5"), "request_id", "left")
    return out.select("request_id", "status", F.when(F.col("status") == "sent", F.col("file_id")).alias("file_id"),
                      "n_bytes", "md5")


def encrypted_file_transfer(spark: SparkSession, tables: str) -> DataFrame:
    """Serve every request through the encrypted transfer job."""
    base = fresh_path(spark, "outputs", "encrypted_file_transfer")
    return serve_requests(spark, tables, base + "/staged_ciphertext", base + "/delivered")


ENCRYPTED_FILE_TRANSFER_SQL = f"""
WITH {_RESOLVED_SQL},
j AS (
  SELECT resolved.*, s.session_id IS NOT NULL AS known,
         s.key_hex IS NOT NULL AND regexp_full_match(s.key_hex, '[0-9a-fA-F]{{32}}') AS good_key
  FROM resolved LEFT JOIN transfer_session s USING (session_id))
SELECT request_id,
       CASE WHEN NOT known THEN 'unknown_session' WHEN NOT good_key THEN 'bad_key'
            WHEN file_id IS NULL THEN 'no_file' ELSE 'sent' END AS status,
       CASE WHEN known AND good_key THEN file_id END AS file_id,
       CASE WHEN known AND good_key AND file_id IS NOT NULL THEN n_bytes END AS n_bytes,
       CASE WHEN known AND good_key AND file_id IS NOT NULL
            THEN (SELECT md5(content) FROM payload_file p WHERE p.file_id = j.file_id) END AS md5
FROM j
"""


def resend_plan(spark: SparkSession, tables: str, plan: str, unsendable: str) -> DataFrame:
    """The encrypted blocks that unfinished transfers still need, in order.

    Writes ``request_id, block_no, n_bytes, cipher_hex`` to ``plan``, each
    request's blocks together and in order, and to ``unsendable`` the
    unfinished requests whose session is unknown or has no valid key. Neither
    holds plaintext or keys. Blocks are encrypted one by one; a full block is
    not padded. Returns the plan read back.
    """
    requests = resolved_requests(spark, tables).select("request_id", "session_id", "file_id")
    keys = _t(spark, tables, "transfer_session").select(
        "session_id", F.when(enc.valid_hex_key("key_hex"), F.unhex("key_hex")).alias("key"))
    ranges = missing_block_ranges(spark, tables).join(requests, "request_id").join(keys, "session_id", "left")
    ranges.filter("key is null").select("request_id", "session_id").distinct().write.mode("overwrite").parquet(
        unsendable)
    contents = _t(spark, tables, "payload_file").select("file_id", "content")
    cut = F.transform(F.sequence("first_block", "last_block"), lambda i: F.struct(
        i.cast("int").alias("block_no"),
        F.substring("content", (i * enc.AES_BLOCK + 1).cast("int"), F.lit(enc.AES_BLOCK)).alias("block")))
    blocks = (ranges.filter("key is not null").join(contents, "file_id")
              .select("request_id", "key", F.explode(cut).alias("b")).select("request_id", "key", "b.*"))
    # The cipher always pads; the padding of a full block is a block of its own.
    cipher = F.substring(enc.encrypt("block", F.col("key"), "ECB"), 1, enc.AES_BLOCK)
    (blocks.select("request_id", "block_no", F.length("block").alias("n_bytes"),
                   F.lower(F.hex(cipher)).alias("cipher_hex"))
     .repartition("request_id").sortWithinPartitions("request_id", "block_no")
     .write.mode("overwrite").parquet(plan))
    return spark.read.parquet(plan)


def transfer_resend_plan(spark: SparkSession, tables: str) -> DataFrame:
    """What to send again so that every stopped transfer resumes."""
    base = fresh_path(spark, "outputs", "transfer_resend_plan")
    return resend_plan(spark, tables, f"{base}/plan", f"{base}/unsendable")


def resume_transfers(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Send what stopped transfers still lack, and write the completed files.

    The sending end stages the encrypted missing blocks under ``folder/plan``.
    The receiving end decrypts them, joins them with the blocks it holds and
    writes each file as ``<request_id>/<file_id>`` under ``folder/received/intact``,
    or under ``folder/received/differing`` when a held block was wrong. Of
    differing copies of a held block, the one sent first counts (then received
    first, then the lowest bytes). A rerun with the same ``folder`` after a
    stop replaces the same files.
    """
    plan = resend_plan(spark, tables, f"{folder}/plan", f"{folder}/unsendable")
    keys = _t(spark, tables, "transfer_session").select("session_id", F.unhex("key_hex").alias("key"))
    resent_counts = plan.groupBy("request_id").agg(F.count("*").alias("n_resent"))
    resumed = (resolved_requests(spark, tables).select("request_id", "session_id", "file_id", "n_bytes")
               .join(resent_counts, "request_id"))

    # The cipher expects padding, which full blocks travel without: add the padding block back.
    cipher = F.unhex("cipher_hex")
    padding = enc.encrypt(F.lit(b""), F.col("key"), "ECB")
    sealed = F.when(F.col("n_bytes") == enc.AES_BLOCK, F.concat(cipher, padding)).otherwise(cipher)
    resent = (plan.join(resumed.select("request_id", "session_id"), "request_id").join(keys, "session_id")
              .select("request_id", "block_no", enc.decrypt(sealed, F.col("key"), "ECB", strict=True).alias("block")))

    first_copy = F.min(F.struct("sent_at", "received_at", "block"))["block"]
    held = (_t(spark, tables, "received_block").join(resumed.select("request_id", "n_bytes"), "request_id")
            .filter((F.col("block_no") >= 0) & (F.col("block_no").cast("long") * enc.AES_BLOCK < F.col("n_bytes")))
            .groupBy("request_id", "block_no").agg(first_copy.alias("block")))

    wanted = _t(spark, tables, "payload_file").select("file_id", F.sha2("content", 256).alias("wanted"))
    joined = (enc.block_assemble(held.unionByName(resent), "request_id")
              .join(resumed.select("request_id", "file_id"), "request_id").join(wanted, "file_id"))
    place = F.when(F.sha2("content", 256) == F.col("wanted"), "intact").otherwise("differing")
    files = joined.select(F.concat_ws("/", place, F.col("request_id").cast("string"), F.col("file_id").cast("string"))
                          .alias("path"), "content")
    sink_binary_files(files, f"{folder}/received").write.mode("overwrite").parquet(f"{folder}/written")

    part = F.split("path", "/")
    written = spark.read.parquet(f"{folder}/written").select(
        part[1].cast("long").alias("request_id"), "n_bytes", "md5", (part[0] == "intact").alias("intact"))
    held_counts = held.groupBy("request_id").agg(F.count("*").alias("n_held"))
    return (written.join(resent_counts, "request_id").join(held_counts, "request_id", "left")
            .select("request_id", F.coalesce("n_held", F.lit(0).cast("long")).alias("n_held"), "n_resent", "n_bytes",
                    "md5", "intact"))


def transfer_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Resume every stopped transfer: blocks held and resent, and whether the file is right."""
    return resume_transfers(spark, tables, fresh_path(spark, "outputs", "transfer_resume"))


TRANSFER_RESUME_SQL = f"""
WITH {_RESOLVED_SQL},
wanted AS (
  SELECT r.request_id, hex(f.content) AS content, unnest(range(CAST(ceil(r.n_bytes / 16) AS BIGINT))) AS block_no
  FROM resolved r JOIN transfer_session s USING (session_id) JOIN payload_file f ON f.file_id = r.file_id
  WHERE regexp_full_match(s.key_hex, '[0-9a-fA-F]{{32}}')),
held AS (
  SELECT DISTINCT ON (request_id, block_no) request_id, block_no, hex(block) AS block FROM received_block
  ORDER BY request_id, block_no, sent_at, received_at, hex(block)),
joined AS (
  SELECT request_id, count(block) AS n_held, count(*) - count(block) AS n_resent, any_value(content) AS content,
         string_agg(coalesce(block, substr(content, block_no * 32 + 1, 32)), '' ORDER BY block_no) AS bytes
  FROM wanted LEFT JOIN held USING (request_id, block_no) GROUP BY request_id)
SELECT request_id, n_held, n_resent, CAST(length(bytes) / 2 AS BIGINT) AS n_bytes, md5(unhex(bytes)) AS md5,
       bytes = content AS intact
FROM joined WHERE n_resent > 0
"""

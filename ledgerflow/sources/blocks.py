"""Block fetches: archived ``eth_getBlockByNumber`` responses.

Each response row is one fetch attempt.  A response is usable when its body parses
and its ``result`` is a non-null object; anything else is a failure with a reason.
The large body is parsed once, and only the few columns a job needs travel through
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hexcodec import hex_to_long
from ledgerflow.functions.jsontext import is_json_object, parse_object
from ledgerflow.functions.records import utc_hour
from ledgerflow.schemas import BLOCK_BODY_SCHEMA, RAW_TX_FIELDS
from ledgerflow.sources.heads import block_heads, classify_heads

# Failure reasons of a fetch attempt, from the transport outwards.  Reasons never
# carry the request URL, which holds the provider key.
FETCH_ERRORS = ["timeout", "http", "bad_body", "rpc_error", "null_result", "not_fetched"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Every attempt with its parsed body ``_b``, the decoded requested number, whether
    it is usable, and the failure reason otherwise."""
    parsed = responses.withColumn("_b", parse_object(F.col("body"), BLOCK_BODY_SCHEMA))
    usable = F.col("_b.result").isNotNull()
    # CASE WHEN evaluates branches in order, so the extra parse that tells a broken
    # body from an error body only runs for failed attempts.
    error = (F.when(usable, F.lit(None).cast("string"))
             .when(F.col("http_status").isNull(), F.lit("timeout"))
             .when(F.col("http_status") != 200, F.lit("http"))
             .when(~is_json_object(F.col("body")), F.lit("bad_body"))
             .when(F.col("_b.error").isNotNull(), F.lit("rpc_error"))
             .otherwise(F.lit("null_result")))
    return parsed.select(
        "*",
        hex_to_long(F.col("requested"), invalid_as_zero=False).alias("block_number"),
        usable.alias("usable"),
        error.alias("error"),
    )


def attempts(responses: DataFrame) -> DataFrame:
    """Narrow view of the attempts: no body, so joins on it shuffle little."""
    return parse_responses(responses).select(
        "chain", "requested", "block_number", "fetched_at", "http_status", "usable", "error",
        F.coalesce(F.size("_b.result.transactions"), F.lit(0)).cast("bigint").alias("tx_found"))


def drop_missing_blocks(responses: DataFrame) -> DataFrame:
    """Every attempt marked usable or not; the unusable ones are the blocks to fetch again."""
    return attempts(responses).select("chain", "requested", "block_number", "fetched_at", "usable")


def usable_blocks(responses: DataFrame) -> DataFrame:
    """Usable attempts with the parsed block (``_b.result``)."""
    return parse_responses(responses).filter("usable")


def explode_transactions(responses: DataFrame) -> DataFrame:
    """One row per transaction of each usable block, raw fields as text.

    ``block_timestamp_hex`` is the block's timestamp or '0x0' when missing; a missing,
    null or empty list gives no rows.  ``has_input`` tells a missing input key from one
    holding null.  A block fetched twice gives its rows twice.
    """
    blocks = usable_blocks(responses).select(
        "chain", "fetched_at",
        F.coalesce(F.col("_b.result.timestamp"), F.lit("0x0")).alias("block_timestamp_hex"),
        F.posexplode(F.col("_b.result.transactions")).alias("tx_index", "tx"))
    return blocks.select(
        "chain", "fetched_at", "block_timestamp_hex",
        F.col("tx_index").cast("int").alias("tx_index"),
        *[F.col("tx")[f].alias(f) for f in RAW_TX_FIELDS],
        F.map_contains_key(F.col("tx"), "input").alias("has_input"),
    )


def block_tx_counts(responses: DataFrame) -> DataFrame:
    """Per usable attempt: transactions found and messages queued (every one is queued)."""
    txs = F.col("_b.result.transactions")
    found = F.when(txs.isNull(), F.lit(0)).otherwise(F.size(txs)).cast("bigint")
    return usable_blocks(responses).select(
        "chain", "block_number", "fetched_at", found.alias("tx_found"), found.alias("sent"))


def fetch_blocks(heads: DataFrame, responses: DataFrame) -> DataFrame:
    """Each valid head against each attempt at its block, or 'not_fetched' if none.

    Both sides are keyed by (chain, block_number); the attempts side carries no body,
    so the join shuffles a few narrow columns.
    """
    h = block_heads(heads).select("chain", "block_number", "received_at")
    a = attempts(responses).select("chain", "block_number", "fetched_at", "http_status",
                                   "usable", "error")
    joined = h.join(a, ["chain", "block_number"], "left")
    return joined.select(
        "chain", "block_number", "received_at", "fetched_at", "http_status",
        F.when(F.col("fetched_at").isNull() & F.col("usable").isNull(), F.lit("not_fetched"))
        .otherwise(F.col("error")).alias("error"),
        F.coalesce(F.col("usable"), F.lit(False)).alias("has_block"),
    )


def refetch_failed_blocks(heads: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct announced blocks with no usable attempt, including never-fetched ones."""
    return failed_blocks(heads, attempts(responses))


def failed_blocks(heads: DataFrame, tried: DataFrame) -> DataFrame:
    """The same from the result of ``attempts``."""
    h = (block_heads(heads).groupBy("chain", "block_number")
         .agg(F.min("received_at").alias("first_seen")))
    # The latest attempt's reason, as one bigint so the maximum stays a hash aggregate:
    # fetch time in microseconds * 8 + the reason's position in FETCH_ERRORS.
    codes = F.array_position(F.array(*[F.lit(e) for e in FETCH_ERRORS]), F.col("error")) - 1
    packed = F.unix_micros("fetched_at") * 8 + codes
    a = (tried.filter(F.col("block_number").isNotNull())
         .groupBy("chain", "block_number")
         .agg(F.count(F.lit(1)).alias("attempts"),
              F.max(F.col("usable").cast("int")).alias("any_usable"),
              F.max(packed).alias("_latest")))
    last_error = F.try_element_at(F.array(*[F.lit(e) for e in FETCH_ERRORS]),
                              (F.pmod(F.col("_latest"), F.lit(8)) + 1).cast("int"))
    joined = h.join(a, ["chain", "block_number"], "left")
    return joined.filter(F.coalesce(F.col("any_usable"), F.lit(0)) == 0).select(
        "chain", "block_number",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce(last_error, F.lit("not_fetched")).alias("last_error"),
        "first_seen")


def head_fetch_coverage(heads: DataFrame, responses: DataFrame) -> DataFrame:
    """Per chain and UTC hour of arrival: heads received, confirmations, malformed,
    valid heads, distinct blocks and distinct blocks with a usable attempt."""
    classified = classify_heads(heads).withColumn("hour", utc_hour(F.col("received_at")))
    counts = classified.groupBy("chain", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == "confirmation").alias("confirmations"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"),
        F.count_if(F.col("kind") == "head").alias("valid_heads"))
    blocks = classified.filter(F.col("kind") == "head") \
        .select("chain", "hour", "block_number").distinct()
    fetched = attempts(responses).filter("usable").select("chain", "block_number").distinct()
    per_hour = (blocks.join(fetched.withColumn("fetched", F.lit(1)), ["chain", "block_number"], "left")
                .groupBy("chain", "hour")
                .agg(F.count(F.lit(1)).alias("distinct_blocks"),
                     F.count("fetched").alias("fetched_blocks")))
    return (counts.join(per_hour, ["chain", "hour"], "left")
            .select("chain", "hour", "messages", "confirmations", "malformed", "valid_heads",
                    F.coalesce(F.col("distinct_blocks"), F.lit(0)).cast("bigint").alias("distinct_blocks"),
                    F.coalesce(F.col("fetched_blocks"), F.lit(0)).cast("bigint").alias("fetched_blocks")))


# The same splits in SQL (DuckDB dialect), used to test the plans above.
_ATTEMPTS_SQL = """
WITH valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS json_body FROM block_responses),
attempts AS (
  SELECT chain, requested, fetched_at, http_status,
         CASE WHEN regexp_full_match(requested, '(0[xX])?[0-9a-fA-F]+')
              THEN TRY_CAST('0x' || regexp_replace(requested, '^0[xX]', '') AS BIGINT) END AS block_number,
         coalesce(json_type(json_extract(json_body, '$.result')) = 'OBJECT', false) AS usable,
         json_array_length(json_extract(json_body, '$.result.transactions')) AS n_tx,
         CASE WHEN json_type(json_extract(json_body, '$.result')) = 'OBJECT' THEN NULL
              WHEN http_status IS NULL THEN 'timeout'
              WHEN http_status <> 200 THEN 'http'
              WHEN json_body IS NULL OR json_type(json_body) <> 'OBJECT' THEN 'bad_body'
              WHEN coalesce(json_type(json_extract(json_body, '$.error')), 'NULL') <> 'NULL' THEN 'rpc_error'
              ELSE 'null_result' END AS error
  FROM valid)
"""

DROP_MISSING_BLOCKS_SQL = _ATTEMPTS_SQL + """
SELECT chain, requested, block_number, fetched_at, usable FROM attempts
"""

BLOCK_TX_COUNTS_SQL = _ATTEMPTS_SQL + """
SELECT chain, block_number, fetched_at, coalesce(n_tx, 0) AS tx_found, coalesce(n_tx, 0) AS sent
FROM attempts WHERE usable
"""

# Head classification in SQL (DuckDB dialect): a head is a JSON object whose params
# member is an object with a hex result.number within bigint; a JSON object without
# params is a confirmation; everything else is malformed.
HEAD_CLASSIFICATION_SQL = """,
head_json AS (
  SELECT chain, received_at, CASE WHEN json_valid(message) THEN message END AS jm FROM chain_heads),
head_parts AS (
  SELECT chain, received_at, coalesce(json_type(jm) = 'OBJECT', false) AS is_object,
         coalesce(json_type(json_extract(jm, '$.params')) = 'OBJECT', false) AS has_params,
         json_extract_string(jm, '$.params.result.number') AS num
  FROM head_json),
classified AS (
  SELECT chain, received_at, number AS block_number,
         CASE WHEN is_object AND has_params AND number IS NOT NULL THEN 'head'
              WHEN is_object AND NOT has_params THEN 'confirmation' ELSE 'malformed' END AS kind
  FROM (SELECT *, CASE WHEN regexp_full_match(num, '(0[xX])?[0-9a-fA-F]+')
                       THEN TRY_CAST('0x' || regexp_replace(num, '^0[xX]', '') AS BIGINT) END AS number
        FROM head_parts))
"""

FETCH_BLOCKS_SQL = _ATTEMPTS_SQL + HEAD_CLASSIFICATION_SQL + """
SELECT h.chain, h.block_number, h.received_at, a.fetched_at, a.http_status,
       CASE WHEN a.chain IS NULL THEN 'not_fetched' ELSE a.error END AS error,
       coalesce(a.usable, false) AS has_block
FROM classified h LEFT JOIN attempts a ON a.chain = h.chain AND a.block_number = h.block_number
WHERE h.kind = 'head'
"""

REFETCH_FAILED_BLOCKS_SQL = _ATTEMPTS_SQL + HEAD_CLASSIFICATION_SQL + """,
announced AS (
  SELECT chain, block_number, min(received_at) AS first_seen FROM classified WHERE kind = 'head' GROUP BY 1, 2),
tried AS (
  SELECT chain, block_number, count(*) AS attempts, bool_or(usable) AS any_usable,
         arg_max(error, fetched_at) AS last_error
  FROM attempts WHERE block_number IS NOT NULL GROUP BY 1, 2)
SELECT h.chain, h.block_number, coalesce(t.attempts, 0) AS attempts,
       coalesce(t.last_error, 'not_fetched') AS last_error, h.first_seen
FROM announced h LEFT JOIN tried t ON t.chain = h.chain AND t.block_number = h.block_number
WHERE NOT coalesce(t.any_usable, false)
"""

HEAD_FETCH_COVERAGE_SQL = _ATTEMPTS_SQL + HEAD_CLASSIFICATION_SQL + """,
fetched AS (SELECT DISTINCT chain, block_number FROM attempts WHERE usable),
hourly AS (
  SELECT c.*, to_timestamp(floor(epoch(c.received_at) / 3600) * 3600) AS hour,
         f.block_number IS NOT NULL AS was_fetched
  FROM classified c LEFT JOIN fetched f ON f.chain = c.chain AND f.block_number = c.block_number)
SELECT chain, hour, count(*) AS messages,
       count(*) FILTER (WHERE kind = 'confirmation') AS confirmations,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(*) FILTER (WHERE kind = 'head') AS valid_heads,
       count(DISTINCT block_number) FILTER (WHERE kind = 'head') AS distinct_blocks,
       count(DISTINCT block_number) FILTER (WHERE kind = 'head' AND was_fetched) AS fetched_blocks
FROM hourly GROUP BY 1, 2
"""

# Exploded transactions in SQL (DuckDB dialect), used to test ``explode_transactions``
# and the per-field transforms built on it.
EXPLODED_TRANSACTIONS_CTE = """
WITH valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS json_body FROM block_responses),
blocks AS (
  SELECT chain, fetched_at, requested,
         coalesce(json_extract_string(json_body, '$.result.timestamp'), '0x0') AS block_timestamp_hex,
         CASE WHEN json_type(json_extract(json_body, '$.result.transactions')) = 'ARRAY'
              THEN CAST(json_extract(json_body, '$.result.transactions') AS JSON[]) END AS txs
  FROM valid WHERE json_type(json_extract(json_body, '$.result')) = 'OBJECT'),
positions AS (
  SELECT chain, fetched_at, requested, block_timestamp_hex, txs,
         UNNEST(generate_series(0, len(txs) - 1)) AS tx_index
  FROM blocks WHERE len(txs) > 0),
exploded AS (
  SELECT chain, fetched_at, requested, block_timestamp_hex, CAST(tx_index AS INTEGER) AS tx_index,
         txs[tx_index + 1] AS tx
  FROM positions)
"""

EXPLODED_TRANSACTIONS_SQL = EXPLODED_TRANSACTIONS_CTE + """
SELECT chain, fetched_at, block_timestamp_hex, tx_index,
       json_extract_string(tx, '$.hash') AS hash, json_extract_string(tx, '$.blockNumber') AS "blockNumber",
       json_extract_string(tx, '$.from') AS "from", json_extract_string(tx, '$.to') AS "to",
       json_extract_string(tx, '$.value') AS value, json_extract_string(tx, '$.gas') AS gas,
       json_extract_string(tx, '$.gasPrice') AS "gasPrice", json_extract_string(tx, '$.input') AS input,
       json_exists(tx, '$.input') AS has_input
FROM exploded
"""

NORMALIZED_ADDRESSES_SQL = EXPLODED_TRANSACTIONS_CTE + """
SELECT chain, json_extract_string(tx, '$.hash') AS hash, tx_index,
       lower(coalesce(json_extract_string(tx, '$.from'), '')) AS from_address,
       lower(coalesce(json_extract_string(tx, '$.to'), '')) AS to_address
FROM exploded
"""

DEFAULT_INPUT_DATA_SQL = EXPLODED_TRANSACTIONS_CTE + """
SELECT chain, json_extract_string(tx, '$.hash') AS hash, tx_index,
       CASE WHEN json_exists(tx, '$.input') THEN json_extract_string(tx, '$.input') ELSE '0x' END AS input_data
FROM exploded
"""

PROVENANCE_SQL = EXPLODED_TRANSACTIONS_CTE + """
SELECT chain, json_extract_string(tx, '$.hash') AS hash, tx_index,
       date_trunc('second', fetched_at) AS ingested_at
FROM exploded
"""

"""Fetching blocks live from a JSON-RPC endpoint, from the executors.

Heads are spread over ``partitions`` tasks and each task asks the endpoint for its
blocks through a ``transport``: a plain, picklable function ``(chain, block_hex) ->
(http_status | None, body | None)``.  The result has the columns of archived fetches
(chain, requested, fetched_at, http_status, body), so every job that reads archived
fetches reads these too.  Spark may rerun a task, so write the responses to a table
before using them twice.

Error texts never include the endpoint URL, which usually carries the provider key.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, str], tuple[int | None, str | None]]

RESPONSE_SCHEMA = "chain string, requested string, fetched_at timestamp, http_status int, body string"


def block_request(block_hex: str) -> str:
    """The JSON-RPC request body for a block with full transaction objects."""
    return json.dumps({"jsonrpc": "2.0", "id": 1, "method": "eth_getBlockByNumber",
                       "params": [block_hex, True]})


def http_transport(urls: dict[str, str], timeout_s: float = 10.0) -> Transport:
    """A transport posting to one endpoint per chain with the standard library.

    One attempt per block; a timeout gives (None, None), an HTTP error its status and
    text.  The URLs stay inside the closure and never reach an error message.
    """
    def fetch(chain: str, block_hex: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(urls[chain], data=block_request(block_hex).encode("utf-8"),
                                         headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None
    return fetch


def fetch_live_blocks(heads: DataFrame, transport: Transport, partitions: int) -> DataFrame:
    """Fetch the block of every (chain, block_hex) head row; one attempt per row.

    ``heads`` needs ``chain`` and ``block_hex`` (the rows of ``block_heads``).  Rows are
    hash-partitioned on the block so retries of one block land in one task, and the
    calls inside a task are sequential, so ``partitions`` bounds the concurrent calls.
    """
    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for chain, block_hex in zip(batch["chain"], batch["block_hex"]):
                status, body = transport(chain, block_hex)
                rows.append((chain, block_hex, pd.Timestamp.now(tz="UTC"), status, body))
            out = pd.DataFrame(rows, columns=["chain", "requested", "fetched_at", "http_status", "body"])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    keyed = heads.select("chain", F.col("block_hex")).repartition(partitions, "chain", "block_hex")
    return keyed.mapInPandas(fetch_batches, RESPONSE_SCHEMA)

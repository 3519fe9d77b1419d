"""What the last bytes of a transaction's payload say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.suffix import suffix_join
from ledgerlake.plans.contracts import CLONE_SUFFIX

# Known endings of payloads, in hex.
PAYLOAD_ENDINGS = {
    "unlimited amount": "ff" * 32,  # the largest number as last argument, as in approvals without a limit
    "clone deployment": CLONE_SUFFIX,  # the end of a minimal clone's code
    "inscription": "227d",  # the end of a JSON object whose last value is a text
}


def payload_markers(spark: SparkSession) -> DataFrame:
    """The known endings as a table of (marker, ending)."""
    return spark.createDataFrame([(bytes.fromhex(end), name) for name, end in PAYLOAD_ENDINGS.items()], "marker binary, ending string")


def marked_transactions(txs: DataFrame, markers: DataFrame) -> DataFrame:
    """Transactions whose payload ends with one of ``markers`` (marker, ending), named by the longest that fits."""
    t = txs.select("blockchain", "block_time", "hash", "from_address", "to_address", "data")
    found = suffix_join(t, "data", markers, "marker", "ending").where("ending is not null")
    return found.select("blockchain", found.hash.alias("tx_hash"), "block_time", "from_address", "to_address", "ending")

"""Text inscriptions carried in transaction call data (``data:,{...}``).

Call data is decoded as UTF-8 with invalid bytes replaced, and the JSON body is
parsed with Spark's variant parser. That parser stops after the first complete
value, so a body only counts as one valid JSON object when it also parses as
the single element of ``[body]`` and as the value of ``{"k": body}``: trailing
text after the object breaks one of those two wrappings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker that starts a text inscription (8 characters).
INSCRIPTION_PREFIX = 'data:,{"'


def _string_field(name: str) -> Column:
    """The top-level field ``name`` of the parsed body ``_v`` when it is a JSON string."""
    field = F.expr(f"try_variant_get(_v, '$.{name}')")
    return F.when(F.schema_of_variant(field) == "STRING",
                  F.expr(f"try_variant_get(_v, '$.{name}', 'string')"))


def inscriptions(txs: DataFrame) -> DataFrame:
    """Successful transactions whose data is a text inscription, with its JSON fields."""
    text = F.make_valid_utf8(F.col("data").cast("string"))
    t = (txs.filter(F.col("success"))
         .withColumn("_text", text)
         .filter(F.col("_text").startswith(INSCRIPTION_PREFIX))
         .withColumn("full_inscription", F.expr("substring(_text, instr(_text, '{'))")))
    body = F.col("full_inscription")
    parsed = F.try_parse_json(body)
    as_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    as_value = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    valid = (parsed.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT")
             & as_array.isNotNull() & as_value.isNotNull()
             & F.expr("try_variant_get(try_parse_json(concat('[', full_inscription, ']')), '$[1]')").isNull())
    t = t.withColumn("_v", F.when(valid, parsed))
    return t.select(
        "blockchain", "block_time", "block_number", F.col("hash").alias("tx_hash"), "tx_index",
        F.col("from_address").alias("tx_from"), F.col("to_address").alias("tx_to"),
        _string_field("p").alias("inscription_standard"),
        _string_field("op").alias("operation"),
        _string_field("tick").alias("inscription_symbol"),
        _string_field("max").alias("_max"),
        _string_field("lim").alias("_lim"),
        _string_field("amt").alias("_amt"),
        "full_inscription")


def _as_amount(col: str) -> Column:
    c = F.col(col)
    return F.when(c.rlike("^[0-9]{1,38}$"), c.cast("decimal(38,0)"))


_COLS = ["blockchain", "block_time", "block_number", "tx_hash", "tx_index", "tx_from", "tx_to",
         "inscription_standard", "operation", "inscription_symbol"]


def inscription_deploys(txs: DataFrame) -> DataFrame:
    """Deploy operations with their maximum supply and per-mint limit."""
    i = inscriptions(txs).filter(F.col("operation") == "deploy")
    return i.select(*_COLS, _as_amount("_max").alias("max_supply"),
                    _as_amount("_lim").alias("mint_limit"), "full_inscription")


def inscription_mints(txs: DataFrame) -> DataFrame:
    """Mint operations (exact, case-sensitive ``mint``) with the minted amount."""
    i = inscriptions(txs).filter(F.col("operation") == "mint")
    return i.select(*_COLS, _as_amount("_amt").alias("amount"), "full_inscription")

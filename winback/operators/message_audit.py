"""Checks of stored offer messages against the rules that text models are given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winback.functions.text import WHITE_SPACE, stripped

#: How many sentences a message may have.
MAX_SENTENCES = 4


def message_audit(ledger: DataFrame, users: DataFrame, products: DataFrame, max_sentences: int = MAX_SENTENCES) -> DataFrame:
    """One row per offer and ``fault`` of its message.

    - ``no_text``: nothing but white space; the other faults are then not looked for
    - ``no_name``: the first word of the shopper's name is missing
    - ``no_product``: the product's name is missing
    - ``no_discount``: a discount is offered, but no percentage in the text equals it
    - ``discount_in_nudge``: a percentage is named, but no discount is offered
    - ``too_long``: more than ``max_sentences`` sentences

    Names that are unknown or blank are not looked for. Copies of a ledger row have the same faults,
    so the faults are made unique, not the much larger messages.
    """
    first_word = F.regexp_extract("name", f"[^{WHITE_SPACE}]+", 0)
    names = users.select("user_id", first_word.alias("first_word"))
    titles = products.select("product_id", stripped("name").alias("title"))
    text, offered = F.col("message_text"), F.col("message_type") == "discount"
    # A sentence ends where white space or nothing follows . ! or ?; text after the last end is one more.
    ends = F.regexp_count(text, F.lit(rf"[.!?](?=[{WHITE_SPACE}]|\z)"))
    sentences = ends + F.when(F.substring(stripped(text), -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    percentages = F.regexp_extract_all(text, F.lit(r"(?<![0-9])([0-9]+(?:\.[0-9]+)?)%"), F.lit(1))
    named = F.exists(percentages, lambda number: number.cast("double") == F.col("discount_applied").cast("double"))
    has_text = F.coalesce(stripped(text), F.lit("")) != ""
    faults = {
        "no_text": ~has_text,
        "no_name": has_text & (F.col("first_word") != "") & ~text.contains(F.col("first_word")),
        "no_product": has_text & (F.col("title") != "") & ~text.contains(F.col("title")),
        "no_discount": has_text & offered & ~named,
        "discount_in_nudge": has_text & ~offered & (F.size(percentages) > 0),
        "too_long": has_text & (sentences > max_sentences),
    }
    found = F.array_compact(F.array(*[F.when(is_faulty, F.lit(fault)) for fault, is_faulty in faults.items()]))
    return (ledger.select("offer_id", "user_id", "product_id", "discount_applied", "message_type", "message_text")
            .join(names, "user_id", "left").join(titles, "product_id", "left")
            .select("offer_id", F.explode(found).alias("fault")).distinct())

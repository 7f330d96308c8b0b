"""Model-written text with a template fallback, as a batch enrichment.

The caller supplies ``model_factory``: a zero-argument callable, run once per
partition, returning an object with ``complete(system, user, temperature,
max_tokens) -> str``.  Calls run inside ``mapInPandas``; a missing model, an
exception or an empty reply gives null for that row only, and the fallback
is applied JVM-side with ``coalesce``.  Model output is not deterministic,
so jobs write it once before reusing it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from winback.functions.numeric import whole_amount
from winback.operators.frames import broadcast_one_row
from winback.operators.kpis import BRIEFING_COLUMNS, briefing_from_kpis
from winback.operators.messages import offer_prompts, template_text
from winback.policy import DEFAULT_POLICY, Policy
from winback.session import reliable_checkpoint


def _completions(model_factory: Callable, key_cols: list[str], temperature: float,
                 max_tokens: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            model = model_factory()
        except Exception:  # without a model every call below fails into its own row
            model = None
        for batch in batches:
            texts = []
            for system, user in zip(batch["system_prompt"], batch["user_prompt"]):
                try:
                    reply = model.complete(system, user, temperature, max_tokens)
                    reply = reply.strip() if isinstance(reply, str) else None
                except Exception:
                    reply = None
                texts.append(reply or None)
            out = batch[key_cols].copy()
            out["model_text"] = texts
            yield out
    return run


def model_text(prompts: DataFrame, key_cols: list[str], model_factory: Callable | None,
               temperature: float, max_tokens: int) -> DataFrame:
    """``key_cols`` plus ``model_text`` (null when no model or a failed call)."""
    if model_factory is None:
        return prompts.select(*key_cols, F.lit(None).cast("string").alias("model_text"))
    schema = T.StructType([prompts.schema[c] for c in key_cols]
                          + [T.StructField("model_text", T.StringType())])
    return prompts.select(*key_cols, "system_prompt", "user_prompt").mapInPandas(
        _completions(model_factory, key_cols, temperature, max_tokens), schema)


def with_model_message(offers: DataFrame, model_factory: Callable | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The offers plus ``message`` (model text, else the template) and ``source``.

    Every offer column, the prompts and the template travel through one
    ``mapInPandas`` pass, so the offers are computed once and no join is
    needed to bring the text back.
    """
    carried = [c for c in offers.columns if c not in ("user_id", "product_id", "message_type")]
    prompts = offer_prompts(offers.withColumn("template", template_text(policy)), policy,
                            extra=carried + ["template"])
    keys = ["user_id", "product_id", "message_type", *carried, "template"]
    texts = model_text(prompts, keys, model_factory, temperature=0.7, max_tokens=256)
    return texts.select(*offers.columns,
                        F.coalesce("model_text", "template").alias("message"),
                        F.when(F.col("model_text").isNotNull(), F.lit("model"))
                        .otherwise(F.lit("template")).alias("source"))


def generated_messages(offers: DataFrame, model_factory: Callable | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per offer: model text, or the template when the model is absent or fails."""
    return (with_model_message(offers.select("user_id", "product_id", "message_type", "name",
                                             "product_name", "category", "final_discount_pct"),
                               model_factory, policy)
            .select("user_id", "product_id", "message_type",
                    F.col("message").alias("generated_message"), "source"))


BRIEFING_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("icon", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("impact", T.StringType()),
    T.StructField("confidence", T.StringType()), T.StructField("priority", T.IntegerType()),
    T.StructField("action", T.StringType())]))

BRIEFING_SYSTEM = "Reply with valid JSON and no other text."


# KPI columns that a briefing prompt states, by how they are printed.
PROMPT_AMOUNTS = ("revenue", "revenue_target", "revenue_at_risk")
PROMPT_RATES = ("revenue_achievement", "cvr", "abandonment_rate", "roas")
PROMPT_COUNTS = ("total_users", "purchasers", "abandoners", "total_offers_sent",
                 "total_conversions")


def briefing_prompt(kpis: DataFrame, context: DataFrame) -> DataFrame:
    """One prompt per KPI row: the figures as JSON and the required reply shape.

    Amounts are whole with thousands separators, rates have two decimals.
    """
    ask = ("Here are an online shop's figures. Tell its owner the four things that matter "
           "most, numbered by priority from 1. Reply with a JSON array of exactly four "
           "insights. Their fields: priority, icon (one word), title, description (with the "
           "figures behind it), action (one sentence), impact (HIGH IMPACT or MEDIUM IMPACT), "
           "confidence (a percentage). Figures: ")
    figures = F.struct(*[whole_amount(c).alias(c) for c in PROMPT_AMOUNTS],
                       *[F.col(c).cast("decimal(38,2)").alias(c) for c in PROMPT_RATES],
                       *PROMPT_COUNTS)
    data = F.to_json(F.struct(figures.alias("kpis"), *[F.col(c) for c in context.columns]))
    return broadcast_one_row(kpis, context).select(
        "*", F.lit(BRIEFING_SYSTEM).alias("system_prompt"),
        F.concat(F.lit(ask), data).alias("user_prompt"))


def generated_briefings(kpis: DataFrame, context: DataFrame,
                        model_factory: Callable | None = None) -> DataFrame:
    """Four insights per KPI row from a model, or the templated four on failure.

    A reply is accepted only if, after stripping a code fence, it parses as
    an array whose first four items all carry every field.
    """
    if model_factory is None:
        return briefing_from_kpis(kpis).withColumn("source", F.lit("template"))
    # Fix the row ids and cut lineage before calling out, so the replies are
    # requested once and joined back to the rows that asked for them.
    rows = reliable_checkpoint(kpis.withColumn("__row", F.monotonically_increasing_id()))
    prompts = briefing_prompt(rows, context)
    texts = reliable_checkpoint(model_text(prompts, ["__row"], model_factory,
                                           temperature=0.4, max_tokens=1024))
    unfenced = F.regexp_replace(F.regexp_replace(F.trim(F.col("model_text")),
                                                 r"^```(json)?\s*", ""), r"\s*```$", "")
    parsed = texts.select("__row", F.slice(F.from_json(unfenced, BRIEFING_SCHEMA), 1, 4)
                          .alias("items"))
    complete = F.forall(F.col("items"), lambda i: F.coalesce(
        i["icon"].isNotNull() & i["title"].isNotNull() & i["description"].isNotNull()
        & i["impact"].isNotNull() & i["confidence"].isNotNull()
        & i["priority"].isNotNull() & i["action"].isNotNull(), F.lit(False)))
    accepted = parsed.where((F.size("items") == 4) & complete)
    with_reply = rows.join(accepted, "__row", "left")
    from_model = (with_reply.where(F.col("items").isNotNull())
                  .select(F.inline("items"))
                  .select(*BRIEFING_COLUMNS)
                  .withColumn("source", F.lit("model")))
    from_template = (briefing_from_kpis(with_reply.where(F.col("items").isNull())
                                        .drop("items", "__row"))
                     .withColumn("source", F.lit("template")))
    return from_model.unionByName(from_template)

"""Sends, model text and briefings with stub clients: failures stay in their row."""

import datetime as dt
import json
from winback.operators.generation import briefing_prompt, generated_briefings, generated_messages

RUN = dt.datetime(2026, 12, 1, 9)


def _offers(spark):
    # Made-up shoppers; one phone already carries the WhatsApp prefix.
    rows = [("u1", "p1", "Ana", "ana@example.test", "+15551234567", "Desk Lamp", "Home",
             "discount", 15.0),
            ("u2", "p2", None, None, "whatsapp:+15557654321", None, "Home", "nudge", 0.0)]
    return spark.createDataFrame(rows, "user_id string, product_id string, name string, "
                                       "email string, phone string, product_name string, "
                                       "category string, message_type string, "
                                       "final_discount_pct double")


class FlakySms:
    """Stub sender: SMS to u1 fails; everything else goes out."""

    def send(self, channel, recipient, subject, body, key):
        if channel == "sms" and key.startswith("u1|"):
            raise ConnectionError("gateway down")
        return True, None


class EchoModel:
    """Stub text model: fails for nudges, echoes the first prompt line otherwise."""

    def complete(self, system, user, temperature, max_tokens):
        if "stays the same" in user:
            raise TimeoutError("model timed out")
        return "  " + user.splitlines()[0] + "  "


def test_generated_messages_fall_back_per_row(spark):
    got = {r.user_id: r for r in generated_messages(_offers(spark), EchoModel).collect()}
    assert got["u1"].source == "model" and got["u1"].generated_message.startswith("Ana has not paid")
    assert got["u2"].source == "template" and "our product" in got["u2"].generated_message
    none = generated_messages(_offers(spark), None).collect()
    assert {r.source for r in none} == {"template"}


class BriefingModel:
    """Stub model returning a fenced JSON briefing (made-up wording)."""

    def __init__(self, good=True):
        self.good = good

    def complete(self, system, user, temperature, max_tokens):
        items = [{"icon": "$", "title": f"T{i}", "description": "d", "impact": "HIGH IMPACT",
                  "confidence": "80%", "priority": i, "action": "a"} for i in range(1, 6)]
        if not self.good:
            items[1].pop("title")
        return "```json\n" + json.dumps(items) + "\n```"

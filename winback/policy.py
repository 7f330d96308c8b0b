"""Business rules as one frozen, overridable policy object.

Every threshold, probability, discount band, cost and text template the jobs
use lives here, so a team can change a rule in one place and every job picks
it up as a literal (Catalyst folds the constants).
"""

from __future__ import annotations

from dataclasses import dataclass

# Funnel stages in order; events are matched on these exact strings.
FUNNEL_STAGES = ("product_view", "add_to_cart", "checkout_started", "purchase")

# All event types the shop records.
EVENT_TYPES = ("product_view", "add_to_cart", "remove_from_cart",
               "checkout_started", "purchase")

# Intent tier labels, in the order reports list them.
VERY_HIGH = "Very High Intent"
HIGH = "High Intent"
LOW = "Low Intent"
CONVERTED = "Converted"
INTENT_TIERS = (VERY_HIGH, HIGH, LOW, CONVERTED)

# Notification channels and their unit cost per message.
CHANNEL_COSTS = (("email", 0.001), ("sms", 0.01), ("whatsapp", 0.02))


@dataclass(frozen=True)
class Policy:
    """Thresholds and constants for tiers, offers, messages and KPIs."""

    # Intent tiers: view thresholds for Very High and High intent.
    very_high_min_views: int = 10
    high_min_views: int = 5

    # Base purchase probability per tier and the two penalties.
    base_probability: tuple = ((VERY_HIGH, 0.15), (HIGH, 0.35),
                               (LOW, 0.65), (CONVERTED, 1.0))
    unknown_tier_probability: float = 0.65
    many_views_above: int = 12
    many_carts_at_least: int = 2
    probability_step: float = 0.05
    probability_floor: float = 0.05

    # Discount bands: (probability lower bound, discount percent), checked in
    # order; "strictly above" applies to the first band only.
    no_discount_above: float = 0.80
    discount_bands: tuple = ((0.50, 5.0), (0.20, 10.0))
    max_discount: float = 15.0

    # An offer must keep at least this margin percentage after the discount.
    margin_floor: float = 20.0

    # Channels and unit costs; revenue target for the dashboard.
    channel_costs: tuple = CHANNEL_COSTS
    revenue_target: float = 50000.0
    recovery_low_share: float = 0.30
    recovery_high_share: float = 0.50

    # Health score weights and labels.
    retention_weight: float = 0.6
    achievement_weight: float = 0.4
    excellent_from: float = 90.0
    risk_below: float = 75.0

    # Message templates.  Slots: {name}, {product}, {pct}, {category}.
    discount_template: str = (
        "Good news, {name}: {product} now costs you {pct}% less. Your cart is "
        "saved, and paying takes a minute.")
    nudge_template: str = (
        "Hello {name}, we have kept {product} in your cart. If anything about "
        "it is unclear, just reply to this message.")
    email_subject_template: str = "{product}: saved for you, {name}"
    default_name: str = "Customer"
    default_product: str = "our product"

    # Instructions for a text model writing offer messages.
    discount_system_prompt: str = (
        "You answer for a small online shop. A shopper filled a cart, did not "
        "pay, and now gets a lower price. Tell them so in two or three friendly "
        "sentences, with the reduction exactly as given. Plain text only.")
    nudge_system_prompt: str = (
        "You answer for a small online shop. A shopper filled a cart and did "
        "not pay. Remind them in two or three friendly sentences and say what "
        "the item is good for. The price stays as it is. Plain text only.")

    # The request half of a model prompt: a head for every offer, then what
    # the shopper gets.
    prompt_head_template: str = "{name} has not paid for this item yet: {product} ({category})."
    prompt_discount_template: str = " The price drops by {pct}%."
    prompt_nudge_template: str = " The price stays the same."

    stages: tuple = FUNNEL_STAGES

    @property
    def channels(self) -> tuple:
        return tuple(name for name, _ in self.channel_costs)


DEFAULT_POLICY = Policy()
